"""Column expressions for chat messages, prompts and responses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelframe.functions.arrays import ColumnOrName, to_column

# Fixed prompt strings. Fine-tuned models and saved agents depend on their exact wording.
CLASSIFIER_INSTRUCTION = (
    "You are a classifier. Write a response that appropriately classifies the user prompt in "
    "one of the following classes. Reply with only and exactly the full class name.\n\nClasses:\n"
)
ADDRESS_INSTRUCTION = "Extract the email address in JSON format: "
USER_CONTEXT_PREFIX = "\nThe user email is "
REQUEST_TIME_PREFIX = "The time of this request is "


def prompt(instruction: str, text: ColumnOrName) -> Column:
    """Prepend the instruction to the text. Returns null for null text."""
    return F.concat(F.lit(instruction), text)


def build_classifier_prompt(classes: Column) -> Column:
    """Build the classifier's system prompt from an array of class names, one per line."""
    lines = F.array_join(F.array_append(classes, ""), "\n")
    return F.concat(F.lit(CLASSIFIER_INSTRUCTION), lines, F.lit("\n"))


def message(role: str, content: ColumnOrName) -> Column:
    return F.named_struct(F.lit("role"), F.lit(role), F.lit("content"), content)


def build_conversation(
    system: Column, user: ColumnOrName, assistant: ColumnOrName
) -> Column:
    """Build a training example from a system prompt, user message and target assistant reply."""
    return F.array(
        message("system", system),
        message("user", user),
        message("assistant", assistant),
    )


def last_message_content(messages: ColumnOrName, role: str = "user") -> Column:
    """Return the content of the last message with exactly this role, or null if there is none."""
    role_messages = F.filter(messages, lambda msg: msg["role"] == role)
    return F.try_element_at(role_messages, F.lit(-1))["content"]


def first_choice(response: ColumnOrName) -> Column:
    """Return a chat response's first choice, or null if the response is null or has no choices."""
    return F.get(to_column(response)["choices"], 0)


def reply_text(response: ColumnOrName) -> Column:
    return first_choice(response)["message"]["content"]


def user_email(custom_inputs: ColumnOrName) -> Column:
    """Return the caller's email from a request's custom inputs, or null if missing or empty."""
    return F.nullif(F.try_element_at(custom_inputs, F.lit("user_email")), F.lit(""))
