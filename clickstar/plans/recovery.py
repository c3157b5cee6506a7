"""Loading what the ingest left out: the good lines of export files that were skipped for a bad one."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickstar.plans.star import Star, load_star
from clickstar.sources.exports import skipped_lines
from clickstar.sources.tables import append_load


def load_skipped_exports(star: Star, checked: DataFrame, load_id: int, loaded_at, rejects: str) -> None:
    """Merge the good lines of all skipped files into ``star`` as one load, after setting the bad ones aside.

    ``checked`` has the lines of all export files. The table ``rejects`` gets the bad lines with file, line number and
    reason, stamped with the load. A repeated call with the same load id leaves every table as it is.
    """
    good, bad = skipped_lines(checked)
    append_load(bad, rejects, load_id, loaded_at)
    load_star(star.spark, star.root, good, load_id, loaded_at)
