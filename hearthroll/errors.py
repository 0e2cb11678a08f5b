"""Exceptions that abort a job before it publishes any output."""

from collections.abc import Mapping


class DataQualityError(ValueError):
    """The input failed data quality checks. ``failures`` maps each failed check to its violation count."""

    def __init__(self, dataset_name: str, failures: Mapping[str, int]) -> None:
        self.failures = dict(failures)
        summary = ", ".join(
            f"{check} ({count})" for check, count in self.failures.items()
        )
        super().__init__(f"{dataset_name} failed its checks: {summary}")


class LoadError(RuntimeError):
    """The target's row count does not match the number of rows written to it."""

    def __init__(self, target: str, expected_count: int, actual_count: int) -> None:
        super().__init__(
            f"{expected_count} rows were sent to {target}, but it holds {actual_count}"
        )


class SourceChangedError(ValueError):
    """An incrementally updated output was built from a different source than the current input."""

    def __init__(self, output: str) -> None:
        super().__init__(
            f"{output} was built from another export. Give a new output folder to start from this one."
        )
