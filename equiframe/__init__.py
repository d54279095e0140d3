"""equiframe: equity performance, risk and fundamentals analytics as Spark DataFrame plans."""

from equiframe.config import build_session

__all__ = ["build_session"]
