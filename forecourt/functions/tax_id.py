"""Parse and validate CNPJ tax IDs: 8 company digits, 4 branch digits and 2 check digits."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import length, regexp_replace, substring, when

LENGTH = 14
COMPANY_LENGTH = 8


def digits(text: Column | str) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(text, "[^0-9]+", "")


def company_prefix(text: Column | str) -> Column:
    """Return the 8-digit company prefix, or all available digits if there are fewer."""
    return substring(digits(text), 1, COMPANY_LENGTH)


def company(text: Column | str) -> Column:
    """Return a tax ID's company prefix, ignoring punctuation; null unless the ID has 14 digits."""
    return when(length(digits(text)) == LENGTH, company_prefix(text))


def is_valid(number: Column) -> Column:
    """Return whether a digits-only tax ID has the correct length and check digits."""
    return (length(number) == LENGTH) & check_digits_match(number)


def check_digits_match(number: Column) -> Column:
    """Return whether a 14-digit tax ID ends in the two correct modulo-11 check digits."""
    values = [
        F.ascii(substring(number, index + 1, 1)) - ord("0") for index in range(LENGTH)
    ]

    def is_valid_check_digit(index: int) -> Column:
        weighted_sum = sum(
            value * (2 + i % 8) for i, value in enumerate(reversed(values[:index]))
        )
        remainder = weighted_sum % 11
        return values[index] == when(remainder < 2, 0).otherwise(11 - remainder)

    return is_valid_check_digit(LENGTH - 2) & is_valid_check_digit(LENGTH - 1)
