"""SQL expressions shared by corpus operators."""


def let(name: str, value: str, body: str) -> str:
    """Bind `value` to `name` in `body` to evaluate it once. Spark does no subexpression elimination in lambdas."""
    return f"transform(array({value}), {name} -> {body})[0]"


def content_hash(text: str) -> str:
    """Return SQL for a text's 32-byte SHA-256 digest. Null is hashed as the empty string."""
    return f"unhex(sha2(coalesce(string({text}), ''), 256))"
