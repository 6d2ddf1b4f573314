"""Column expressions: tokens, IPv4 numbers, course URLs, dates and times.

Each function takes and returns ``pyspark.sql.Column`` objects built from
Spark's own expressions, so they run inside whole-stage code generation and
never cross into Python workers.
"""

from quarry.functions.dates import parse_day, utc_day, utc_hour
from quarry.functions.ipv4 import dotted_number, strict_ipv4_number
from quarry.functions.text import fold_word, space_tokens
from quarry.functions.urls import course_host, course_subject, course_teacher, is_course_url

__all__ = [
    "course_host",
    "course_subject",
    "course_teacher",
    "dotted_number",
    "fold_word",
    "is_course_url",
    "parse_day",
    "space_tokens",
    "strict_ipv4_number",
    "utc_day",
    "utc_hour",
]
