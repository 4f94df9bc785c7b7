"""Functions registered by name for use from SQL text.

They are SQL functions whose bodies are built-in expressions, so calls are
inlined into the plan and run in generated code like any built-in.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# name -> (signature, body)
SQL_FUNCTIONS = {
    # "Name:" followed by the argument; a null argument gives "Name:null".
    "add_name": ("x STRING", "STRING", "concat('Name:', coalesce(x, 'null'))"),
    # Characters (code points) of a value's text form; 0 for null.
    "string_length": ("x STRING", "INT", "coalesce(char_length(x), 0)"),
}


def register_sql_functions(spark: SparkSession, names=None) -> None:
    """Create (or replace) the session's temporary SQL functions."""
    for name in names or SQL_FUNCTIONS:
        args, returns, body = SQL_FUNCTIONS[name]
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({args}) RETURNS {returns} RETURN {body}")

