"""Statistical models. Fitting runs Spark jobs eagerly; the returned scores are evaluated lazily."""


class NotConvergedError(RuntimeError):
    """Raised when a model fails to converge within its iteration limit."""
