"""Operators for the email store, a change log with one row per email version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelframe.plans.ordering import latest

# Field templates for sample emails; %s is replaced with the email ID.
SAMPLE_TEMPLATES = {
    "from_email": "from_email_%s@example.com",
    "to_email": "to_email_%s@example.com",
    "title": "Title %s",
    "content": "Content of the email %s which is longer and more descriptive.",
}


def current_emails(changes: DataFrame) -> DataFrame:
    """Return the latest version of each email, unless that version is marked as deleted."""
    return latest(changes, ["id"], "version").filter(~F.col("deleted"))


def sample_emails(spark: SparkSession, count: int) -> DataFrame:
    """Generate templated emails with IDs 1 to ``count`` on the executors."""
    id_str, fields = F.col("id").cast("string"), {}
    for name, template in SAMPLE_TEMPLATES.items():
        prefix, suffix = template.split("%s")
        fields[name] = F.concat(F.lit(prefix), id_str, F.lit(suffix))
    return spark.range(1, count + 1).withColumns(fields)
