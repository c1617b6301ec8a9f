"""Document fingerprints from spot signatures.

Common words are anchors: they are spread over any running text but hardly
found in menus and lists. The content words from one anchor to the next are cut
into successive chains of three, the last of which may be shorter. The start of
the text counts as an anchor too, so every content word is in a chain. The set of
a text's chains is its fingerprint. An added or missing word moves the cuts up to
the next anchor, no further.

Fingerprints are compared by the Jaccard similarity of their sets. Sets are
partitioned by length: if two lengths are so far apart that the similarity
can't reach the wanted minimum, the sets are not compared and count as unlike.

Letters are lower-cased; anything but letters and digits separates words. Texts
without content words have an empty fingerprint. Two empty ones are alike.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Common words of English, German, French and Spanish.
ANCHORS = ("a an and are as at be by for from in is it of on or that the this to was with "
           "als auf das der die ein eine für ist mit nicht sich und von zu "
           "au aux dans des du elle est la le les par pour que qui sur un une "
           "con del el en los las no por se su").split()
#: Content words in a chain at most.
CHAIN = 3


def spot_signatures(text: Column | str, anchors: list[str] = ANCHORS, chain: int = CHAIN) -> Column:
    """The sorted set of 64-bit hashes of a text's chains."""
    plain = F.regexp_replace(F.lower(F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit(""))), r"[^\p{L}\p{M}\p{N}]+", " ")
    spots = F.regexp_replace(plain, f"(?:^| )(?:{'|'.join(anchors)})(?= |$)", "|")
    chains = F.regexp_extract_all(spots, F.lit(f"[^ |]+(?: [^ |]+){{0,{chain - 1}}}"), F.lit(0))
    return F.array_sort(F.array_distinct(F.transform(chains, lambda c: F.xxhash64(c))))


def fingerprint(signatures: Column | str) -> Column:
    """A set of hashes as a string of 16 hex digits each."""
    return F.array_join(F.transform(signatures, lambda s: F.lpad(F.lower(F.hex(s)), 16, "0")), "")


def length_partition(signatures: Column | str, least: float) -> Column:
    """Sets of partitions that aren't the same or neighbours have a similarity under ``least``."""
    return F.floor(F.log(F.greatest(F.size(signatures), F.lit(1))) / -math.log(least))


def similarity(left: str, right: str, least: float = 0.8) -> Column:
    """Jaccard similarity of two columns with sets of hashes; 0 where their lengths rule ``least`` out."""
    shared = F.size(F.array_intersect(left, right))
    either = F.size(left) + F.size(right)
    apart = F.abs(length_partition(left, least) - length_partition(right, least)) > 1
    bound = F.least(F.size(left), F.size(right)) < F.lit(least) * F.greatest(F.size(left), F.size(right))
    return (F.when(F.col(left) == F.col(right), 1.0).when(apart | bound, 0.0)
            .otherwise(shared / F.greatest(either - shared, F.lit(1))))


def add_signatures(docs: DataFrame, text_column: str = "text", name: str = "signatures") -> DataFrame:
    """``docs`` with the texts' sets of hashes as column ``name`` (which must be new)."""
    return docs.withColumn(name, spot_signatures(text_column))
