"""Formatting of amounts and patient ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_amount(amount: Column) -> Column:
    """Amount as report text: two decimals, a comma every three integer digits.

    ``1344`` gives ``1,344.00`` and ``-1234.5`` gives ``-1,234.50``. Decimal input is
    formatted exactly; sort on the numeric column, never on this text.
    """
    return F.format_number(amount, 2)


def patient_key(patient_id: Column) -> Column:
    """Integer patient id as the text id of HL7 messages: zero-padded to at least 7 digits.

    Longer ids are kept whole (``lpad`` would cut them) and a null id stays null
    (``format_string`` alone would give the text ``null``).
    """
    return F.when(patient_id.isNotNull(), F.format_string("%07d", patient_id.cast("long")))
