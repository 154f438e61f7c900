"""Reference SQL (DuckDB dialect) stating what each report returns.

The ``.sql`` files in ``sql/`` are independent restatements of the reports
over the landed tables, registered as views under their own names
(``pitch_feed``, ``teams``, ``players``, ``games``, ``lineups``).  Tests run
them in DuckDB and compare with the Spark results.  Rates use exact
integer arithmetic -- ``(2000*n + d) // (2*d) / 1000`` rounds ``n/d`` half
away from zero -- so both engines must agree to the last digit.

Every query is prefixed with the shared cleaning and plate-appearance
CTEs (``clean_pitches``, ``pa_runs``, ``at_bats``, ``state_values``,
``run_values``); a file that starts
with its own ``WITH`` continues that list.
"""

from __future__ import annotations

from importlib import resources

_SHARED = ["_clean_pitches.sql", "_plate_appearances.sql", "_run_values.sql"]


def _read(name: str) -> str:
    return resources.files("dugout.plans").joinpath("sql", name).read_text(encoding="utf-8")


def _strip_comments(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip()


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    folder = resources.files("dugout.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))


def reference_sql(name: str) -> str:
    """The complete DuckDB query for report ``name``."""
    body = _strip_comments(_read(f"{name}.sql"))
    shared = ",\n".join(_strip_comments(_read(s)) for s in _SHARED)
    if body[:4].upper() == "WITH":
        return f"WITH {shared},\n{body[4:].lstrip()}"
    return f"WITH {shared}\n{body}"
