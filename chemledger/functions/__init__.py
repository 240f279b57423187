"""Column expressions shared by every job.

Each helper takes and returns a ``pyspark.sql.Column`` so it stays inside
Catalyst and whole-stage code generation; none of them is a Python UDF.
"""

from chemledger.functions.fields import (
    NULL_TOKENS,
    REQUIRED_HEADINGS,
    compound_id_of_text,
    load_problem,
    null_tokens_to_null,
)
from chemledger.functions.inchi import strip_stereo
from chemledger.functions.paths import (
    BACKFILE_ROOT,
    FRONTFILE_ROOT,
    MANIFEST_NAME,
    feed_date_of_path,
    feed_dir_of_date,
    file_kind,
    file_name_of_path,
    front_path_of_manifest_entry,
    manifest_entry_dir,
    manifest_entry_file,
    tree_of_path,
    year_dir_of_path,
    year_of_dir,
)

__all__ = [
    "BACKFILE_ROOT",
    "FRONTFILE_ROOT",
    "MANIFEST_NAME",
    "NULL_TOKENS",
    "REQUIRED_HEADINGS",
    "compound_id_of_text",
    "feed_date_of_path",
    "feed_dir_of_date",
    "file_kind",
    "file_name_of_path",
    "front_path_of_manifest_entry",
    "load_problem",
    "manifest_entry_dir",
    "manifest_entry_file",
    "null_tokens_to_null",
    "strip_stereo",
    "tree_of_path",
    "year_dir_of_path",
    "year_of_dir",
]
