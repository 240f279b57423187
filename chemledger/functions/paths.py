"""Paths of the feed tree.

The feed mirror has two trees under its root: daily *frontfiles* in
``data/external/frontfile/YYYY/MM/DD/`` and the yearly *backfile* history in
``data/external/backfile/<year>[_suffix]/``. Catalog paths are relative to the
mirror root.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

FRONTFILE_ROOT = "data/external/frontfile"
BACKFILE_ROOT = "data/external/backfile"
MANIFEST_NAME = "newfiles.txt"
FRONT_DATA_SUFFIX = ".chemicals.tsv.gz"
BACK_DATA_SUFFIX = ".tsv.gz"

_DAY_DIR = "^" + FRONTFILE_ROOT + "/([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]+$"
_YEAR_DIR = "^" + BACKFILE_ROOT + "/([^/]+)/"


def tree_of_path(path: Column) -> Column:
    """'frontfile' or 'backfile' by the path's top directories, else NULL."""
    return F.when(path.startswith(FRONTFILE_ROOT + "/"), F.lit("frontfile")).when(
        path.startswith(BACKFILE_ROOT + "/"), F.lit("backfile")
    )


def file_name_of_path(path: Column) -> Column:
    """The text after the last '/'."""
    return F.substring_index(path, "/", -1)


def feed_date_of_path(path: Column) -> Column:
    """The date spelled by the YYYY/MM/DD directory holding a frontfile file.

    NULL for other paths and for directory names that spell no real date.
    """
    spelled = F.regexp_extract(path, _DAY_DIR, 1)
    return F.when(spelled != "", F.try_to_date(spelled, "yyyy/MM/dd"))


def year_dir_of_path(path: Column) -> Column:
    """The directory directly under the backfile root, else NULL."""
    name = F.regexp_extract(path, _YEAR_DIR, 1)
    return F.when(name != "", name)


def year_of_dir(year_dir: Column) -> Column:
    """The year a backfile directory stands for: its leading digits as INT.

    The text before the first '_' (the whole name without one) counts when it
    is 1 to 9 ASCII digits, so ``1950_1970`` is 1950 and ``2016_2`` is 2016;
    any other name gives NULL.
    """
    head = F.substring_index(year_dir, "_", 1)
    return F.when(head.rlike(r"^[0-9]{1,9}\z"), head.cast("int"))


def utc_date(moment: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.to_date(F.to_utc_timestamp(moment, F.current_timezone()))


def feed_dir_of_date(feed_date: Column) -> Column:
    """Zero-padded ``YYYY/MM/DD`` directory text of a date."""
    return F.date_format(feed_date, "yyyy/MM/dd")


def file_kind(path: Column) -> Column:
    """Classify a catalog path: manifest, front_data, back_data or other.

    Case-sensitive. Supplementary (``.supp``) files count as data here; the
    manifest filter is what keeps them out of a load.
    """
    name = file_name_of_path(path)
    tree = tree_of_path(path)
    return (
        F.when(name == MANIFEST_NAME, F.lit("manifest"))
        .when((tree == "frontfile") & name.endswith(FRONT_DATA_SUFFIX), F.lit("front_data"))
        .when((tree == "backfile") & name.endswith(BACK_DATA_SUFFIX), F.lit("back_data"))
        .otherwise(F.lit("other"))
    )


def manifest_entry_dir(line: Column) -> Column:
    """Directory part of a manifest line: the text before the last '/'."""
    return F.regexp_extract(line, "^(.*)/[^/]*$", 1)


def manifest_entry_file(line: Column) -> Column:
    """File part of a manifest line: the text after the last '/'."""
    return F.substring_index(line, "/", -1)


def front_path_of_manifest_entry(entry_dir: Column, file_name: Column) -> Column:
    """Catalog path of a manifest entry, rooted in the frontfile tree."""
    return F.concat(F.lit(FRONTFILE_ROOT), entry_dir, F.lit("/"), file_name)
