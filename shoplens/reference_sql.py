"""Plain-SQL statements of what some reports return, for cross-checking.

A report may ship a ``<report name>.sql`` file beside its code.  The SQL reads
the stored tables under their stored names (``shop_orders`` and so on) and
states the expected rows in a second SQL engine, with every half-up rounding
done in exact integers.  Tests run the report and its SQL over the same files
and compare the rows.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("shoplens.operators", "shoplens.plans", "shoplens.streaming")


def reference_sql(name: str) -> str | None:
    """The SQL text stored for report ``name``, or ``None``."""
    for pkg in _PACKAGES:
        f = resources.files(pkg) / f"{name}.sql"
        if f.is_file():
            return f.read_text()
    return None


def all_reference_sql() -> dict[str, str]:
    """Every stored report SQL, by report name."""
    out = {}
    for pkg in _PACKAGES:
        for f in resources.files(pkg).iterdir():
            if f.name.endswith(".sql"):
                out[f.name[:-4]] = f.read_text()
    return dict(sorted(out.items()))
