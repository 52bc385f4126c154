"""Query plan patterns shared by the operators, designed to handle data skew at any scale."""
