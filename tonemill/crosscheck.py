"""DuckDB reference queries for validating Spark job results on small datasets.

Each query is stored in a ``sql`` folder next to its job and expects the input tables as views. The
queries favour clarity over performance and share no code with the jobs.
"""

from importlib.resources import files


def load_statements() -> dict[str, str]:
    """Load the full reference query for every job that has one, keyed by job name."""
    return {
        file.name.removesuffix(".sql"): with_analysis_tables(file.read_text("utf-8"))
        for folder in ("plans", "streaming")
        for file in sorted((files("tonemill") / folder / "sql").iterdir(), key=str)
    }


def with_analysis_tables(query: str) -> str:
    """Prepend the shared text analysis CTEs (``stems``, ``terms``, ``features``, ``verdicts``, etc.) to a query."""
    analysis_sql = (files("tonemill") / "operators" / "text_analysis.sql").read_text(
        "utf-8"
    )
    return f"{analysis_sql}\nSELECT * FROM (\n{query})"
