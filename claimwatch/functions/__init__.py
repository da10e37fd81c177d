"""Column expressions. All are Spark built-ins, so they run inside whole-stage codegen."""

from claimwatch.functions.amounts import format_amount, patient_key
from claimwatch.functions.hashing import is_marked, portable_hash

__all__ = ["format_amount", "patient_key", "portable_hash", "is_marked"]
