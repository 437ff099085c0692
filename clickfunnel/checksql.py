"""Check SQL: what queries return, stated for an independent engine (DuckDB).

Each query that has one keeps its check SQL beside its code: shared
relations as ``.sql`` files of CTE definitions next to the module they check
(``sources/dwell_rows.sql``, ``sources/pageview_rows.sql``,
``functions/page_codes.sql``, ``plans/visitor_features.sql``) and the final
SELECT as a constant named ``<QUERY>_SQL`` beside the jobs in ``plans/jobs.py``. ``compose`` joins them into one statement that DuckDB runs over the
stored tables registered as views under their table names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

DWELL_ROWS = _HERE / "sources" / "dwell_rows.sql"
PAGEVIEW_ROWS = _HERE / "sources" / "pageview_rows.sql"
PAGE_CODES = _HERE / "functions" / "page_codes.sql"
VISITOR_FEATURES = _HERE / "plans" / "visitor_features.sql"


def _cte_text(path: Path) -> str:
    lines = [ln for ln in path.read_text().splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip()


def compose(body: str, *relations: Path) -> str:
    """``WITH <relations...> <body>``; ``body`` may start with further CTEs after a comma."""
    ctes = ",\n".join(_cte_text(p) for p in relations)
    body = body.strip()
    if body.startswith(","):
        return f"WITH {ctes}{body}"
    return f"WITH {ctes}\n{body}" if ctes else body


def on_dwell(body: str) -> str:
    """``body`` over the dwell-row relations (parsed, validated, dwell, timed, site)."""
    return compose(body, DWELL_ROWS)


def on_events(body: str) -> str:
    """``body`` over the coded shop events of the dwell log (relation site_events)."""
    return compose(body, DWELL_ROWS, PAGE_CODES)


def on_features(body: str) -> str:
    """``body`` over the visitor feature table of the dwell log (relation features)."""
    return compose(body, DWELL_ROWS, PAGE_CODES, VISITOR_FEATURES)


def on_pageview_events(body: str) -> str:
    return compose(body, PAGEVIEW_ROWS, PAGE_CODES)


def on_pageview_features(body: str) -> str:
    return compose(body, PAGEVIEW_ROWS, PAGE_CODES, VISITOR_FEATURES)


def check_queries() -> dict[str, str]:
    """Check SQL per query name, for the queries whose result SQL states exactly."""
    from clickfunnel.plans import jobs

    return dict(jobs.CHECK_SQL)
