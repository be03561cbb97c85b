"""Text normalisation.

``tidy_text`` trims U+0020 spaces from both ends (tabs and no-break spaces stay),
lower-cases the text and upper-cases each letter that starts it or follows a
U+0020 space: ``"  sean o'BRIEN "`` becomes ``"Sean O'brien"`` and a value of
spaces becomes ``""``. Spark's ``trim`` and ``initcap`` do exactly this.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tidy_text(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.initcap(F.trim(c))

