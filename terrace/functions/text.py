"""Text normalization for matching names regardless of accents, case and whitespace."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column | str) -> Column:
    """Apply NFKD, lowercase, strip nonspacing marks, and collapse and trim ASCII whitespace."""

    # Spark has no built-in Unicode normalization, so use Arrow's vectorized kernels.
    @F.arrow_udf("string")
    def decompose_and_lower(texts: pa.Array) -> pa.Array:
        return pc.utf8_lower(pc.utf8_normalize(texts, "NFKD"))

    unaccented = F.regexp_replace(decompose_and_lower(text), r"\p{Mn}+", "")
    return F.trim(F.regexp_replace(unaccented, r"\s+", " "))
