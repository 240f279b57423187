"""InChI string helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_stereo(inchi: Column) -> Column:
    """Cut an InChI before its first ``/b`` layer, then before its first ``/t``.

    Everything after the cut goes, including ``/m``, ``/s`` and isotope ``/i``
    layers; a string with neither layer is returned unchanged and NULL stays
    NULL. The result is always a prefix of the input and stripping twice equals
    stripping once. Case-sensitive, as InChI layer prefixes are.
    """
    return F.substring_index(F.substring_index(inchi, "/b", 1), "/t", 1)
