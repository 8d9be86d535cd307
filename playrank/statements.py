"""Reference SQL that specifies the result of each exact job.

Each ``sql/<job>.sql`` file in a job package is an unoptimised DuckDB query over the input tables. It is the most
concise specification of the job's result, and the tests check the job against it. Shared CTEs, such as ``splits``,
are defined in ``definitions.sql``.
"""

from importlib.resources import files

JOB_PACKAGES = ("playrank.plans", "playrank.streaming")


def with_definitions(statement: str) -> str:
    """Prepend the shared CTEs to a statement so that it can run on its own."""
    definitions = (files("playrank") / "definitions.sql").read_text(encoding="utf-8")
    return f"{definitions}SELECT * FROM (\n{statement}\n)"


def get_all_statements() -> dict[str, str]:
    """Return the runnable reference SQL of every job that has it, keyed by job name."""
    return {
        file.name.removesuffix(".sql"): with_definitions(
            file.read_text(encoding="utf-8")
        )
        for package in JOB_PACKAGES
        for file in sorted((files(package) / "sql").iterdir(), key=str)
    }
