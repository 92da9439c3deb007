"""SQL quoting helpers for schemas, views and table definitions."""

from feedweir.schemas import Schema


def quote_identifier(name: str) -> str:
    """Quote a column, table or database name with backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_table_identifier(name: str) -> str:
    """A dotted table name such as `clinic.patients`, each part quoted."""
    return ".".join(quote_identifier(part) for part in name.split("."))


def quote_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ddl(schema: Schema) -> str:
    """Format a schema as a DDL column list for readers and CREATE TABLE."""
    return ", ".join(
        f"{quote_identifier(name)} {sql_type}" for name, sql_type in schema.items()
    )
