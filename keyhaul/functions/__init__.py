"""Column expressions used across the jobs."""

from keyhaul.functions.letters import (
    ASCII_LETTERS, check_single_code_point, code_point_length, code_points, count_char,
    h_count, non_ascii_count, random_letters, words)
from keyhaul.functions.rules import (
    VALID_OPS, DeclaredColumn, cast_to_declared, declared_columns, declared_schema,
    first_failure, fits, in_int32, is_valid_op, normalized_op)

__all__ = [
    "ASCII_LETTERS", "check_single_code_point", "code_point_length", "code_points", "count_char",
    "h_count", "non_ascii_count", "random_letters", "words",
    "VALID_OPS", "DeclaredColumn", "cast_to_declared", "declared_columns", "declared_schema",
    "first_failure", "fits", "in_int32", "is_valid_op", "normalized_op",
]
