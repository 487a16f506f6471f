"""Registry of the reports that the CLI can run on a directory, keyed by name."""

import inspect
from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame

from farelake.analytics import queries as analytics
from farelake.audits import queries as audits
from farelake.models import queries as models
from farelake.network import queries as network
from farelake.plans import queries as plans
from farelake.sketches import queries as sketches
from farelake.sources import queries as sources

REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (plans, sources, audits, analytics, network, sketches, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def get_report_settings(report_name: str) -> dict[str, object]:
    """Return a report's optional parameters and their defaults."""
    parameters = inspect.signature(REPORTS[report_name]).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }


def parse_settings(report_name: str, assignments: Iterable[str]) -> dict[str, object]:
    """Parse strings such as `start=2026-01-05` into keyword arguments for the report."""
    defaults = get_report_settings(report_name)
    settings = {}
    for assignment in assignments:
        key, _, value = assignment.partition("=")
        if key not in defaults:
            raise ValueError(f"{report_name} has no setting {key!r}")
        settings[key] = (
            date.fromisoformat(value) if isinstance(defaults[key], date) else value
        )
    return settings


def describe_reports() -> str:
    """Return one line of help text per report, including the names of its settings."""
    lines = []
    for name, report in REPORTS.items():
        settings = "".join(f" [{key}]" for key in get_report_settings(name))
        lines.append(f"{name:28}{inspect.getdoc(report)}{settings}")
    return "\n".join(lines)
