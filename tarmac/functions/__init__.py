"""Column expressions shared by the pipeline; all stay JVM-side (no UDFs)."""
from tarmac.functions.parse import parse_date, parse_double
from tarmac.functions.text import tidy_text

__all__ = [ "parse_date", "parse_double", "tidy_text"]
