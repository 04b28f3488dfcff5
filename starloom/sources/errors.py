"""Exceptions shared by sinks."""

from py4j.protocol import Py4JJavaError


class AppendRejectedError(RuntimeError):
    """Raised when the target table is missing or rejects the rows. The table is left unchanged."""


class WarehouseConnectionError(ConnectionError):
    """Raised when a warehouse is unreachable or denies access. The message includes the cause."""


def summarize_error(error: Exception) -> str:
    """Return the first line of the error message, without the stack trace."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]
