"""SQL identifier quoting."""


def quoted(identifier: str) -> str:
    """Quote an identifier with backticks so its dots, spaces and backticks are treated literally."""
    return "`" + identifier.replace("`", "``") + "`"
