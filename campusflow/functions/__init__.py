"""Column expressions: calendar, text, numeric and nested-record helpers.

Every helper returns a native Spark ``Column`` so it stays inside whole-stage
code generation; none of them runs Python per row.
"""
