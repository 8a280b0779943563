"""Find licence notices with MinHash bands over overlapping windows, in built-in expressions only.

A text is a sequence of lower-case words and version numbers, and a shingle is two of them in a row.
Every window of every template is indexed under its bands. Documents are cut into windows that overlap
by half, and where a band collides, the template's shingles are looked for exactly around that place.

A narrow window lets notices of three words be found; a wide one serves long passages, whose common
word pairs would otherwise collide everywhere. The number of bands follows from the worst window that
a true match can offer.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tripline.llm.frames import with_columns_evaluated_once, null_to_empty
from tripline.llm.license_templates import TEMPLATES, LicenseTemplate
from tripline.operators.joins import union_all
from tripline.sources.tables import literal_table

MIN_CONTAINMENT = 0.85
MISS_PROBABILITY = 0.001
# The index is broadcast. Templates of this many characters in all make one of at most about 100 MB.
MAX_TEMPLATE_CHARACTERS = 500_000

_TOKEN = r"\p{L}+|[0-9]+(?:\.[0-9]+)?"
_NARROW, _WIDE = 2, 8
_ROWS_PER_BAND = 2


@dataclass(frozen=True)
class BandSettings:
    """Windows of ``width`` shingles get this many ``bands``."""

    width: int
    bands: int


def window_width(n_shingles: int) -> int:
    """The width at which a template of so many shingles is indexed."""
    return _WIDE if n_shingles >= 3 * _WIDE else _NARROW


def compute_required_bands(
    n_shingles: int, min_containment: float, miss_probability: float
) -> int:
    """How many bands retrieve a copy of a template in which as many shingles as allowed are changed.

    The copy holds some number of disjoint document windows, and the best of them has no more than
    its share of the changes. That bounds its Jaccard similarity to the template's own window.
    """
    width = window_width(n_shingles)
    disjoint_windows = (n_shingles - width // 2 + 1) // width
    changed = math.floor((1 - min_containment) * n_shingles + 1e-9) // disjoint_windows
    if changed == 0:
        return 1
    collision = ((width - changed) / (width + changed)) ** _ROWS_PER_BAND
    return math.ceil(math.log(miss_probability) / math.log(1 - collision))


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_TOKEN), 0)


def _shingles(tokens: Column) -> Column:
    return array_distinct(
        regexp_extract_all(concat_ws(" ", tokens), lit(r"(?=([^ ]+ [^ ]+))[^ ]+"), 1)
    )


def _with_band_keys(
    rows: DataFrame, settings: Sequence[BandSettings], every_offset: bool
) -> DataFrame:
    """Add the ``offset`` and a ``band_key`` for each band of each window of the column ``tokens``.

    Windows and bands are rows rather than lambdas, so all of this is one loop of generated code.
    """
    width = col("width")
    offset = col("offset")
    tokens = col("tokens")
    scales = (
        struct(lit(scale.width).alias("width"), lit(scale.bands).alias("bands"))
        for scale in settings
    )
    last = F.size(tokens) - 1 - width
    offsets = when(
        last >= 0,
        sequence(lit(0), last, lit(1) if every_offset else shiftright(width, 1)),
    )
    rows = rows.select("*", inline(array(*scales))).select(
        "*", explode(offsets).alias("offset")
    )
    cells = {
        f"cell_{i}": when(
            width > i, F.hash(tokens[offset + i], tokens[offset + i + 1]).cast("long")
        )
        for i in range(max(scale.width for scale in settings))
    }
    rows = with_columns_evaluated_once(rows, **cells).select(
        "*", explode(sequence(lit(1), "bands")).alias("band")
    )

    def minhash(row: int) -> Column:
        # Multiplying by an odd number permutes the 32-bit hashes.
        factor = F.hash("band", lit(row)).bitwiseOR(1)
        return least(*((col(cell) * factor).bitwiseAND(0xFFFFFFFF) for cell in cells))

    band_key = xxhash64(width, "band", *map(minhash, range(_ROWS_PER_BAND)))
    return rows.withColumn("band_key", band_key).drop("width", "bands", "band", *cells)


def _build_template_index(
    templates: DataFrame, min_containment: float, miss_probability: float
) -> tuple[DataFrame, list[BandSettings]]:
    """``band_key, template, template_offset`` for all windows of the templates, and the settings used."""
    sizes = dict(templates.select("template", F.size("tokens") - 1).collect())
    if min(sizes.values()) < _NARROW:
        raise ValueError("a template needs at least three words")
    settings, parts = [], []
    for width in sorted(set(map(window_width, sizes.values()))):
        members = [
            template for template, size in sizes.items() if window_width(size) == width
        ]
        bands = max(
            compute_required_bands(sizes[template], min_containment, miss_probability)
            for template in members
        )
        settings.append(BandSettings(width, bands))
        parts.append(
            _with_band_keys(
                templates.filter(col("template").isin(members)), settings[-1:], True
            )
        )
    return (
        union_all(parts).select(
            "band_key", "template", col("offset").alias("template_offset")
        ),
        settings,
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
    miss_probability: float = MISS_PROBABILITY,
) -> DataFrame:
    """``doc_id``, the sorted names of its ``licenses`` and the ``matches`` behind them, for every row.

    A match is ``(license, template, containment)``: the template's place in the list, and the share
    of its shingles that lie together in the text, at least ``min_containment``. A word-for-word copy
    is always found, an edited one but for ``miss_probability``. Case and punctuation do not count.
    Null and empty texts get empty arrays, repeated rows are answered each, and other columns are ignored.
    """
    if not 0.5 < min_containment <= 1:
        raise ValueError("min_containment must be above 0.5 and at most 1")
    if (
        not 0
        < sum(len(template.text) for template in templates)
        <= MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError(
            f"templates must have 1 to {MAX_TEMPLATE_CHARACTERS} characters in all"
        )
    listed = [(number, *template) for number, template in enumerate(templates)]
    known = literal_table(
        docs.sparkSession, listed, "template int, license string, text string"
    )
    known = with_columns_evaluated_once(known, tokens=_tokenize(col("text")))
    index, settings = _build_template_index(known, min_containment, miss_probability)
    wanted = known.select(
        "template",
        "license",
        F.size("tokens").alias("span"),
        _shingles("tokens").alias("shingles"),
    )

    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    key = struct("doc_id", xxhash64("text").alias("text_hash"))
    windows = _with_band_keys(
        with_columns_evaluated_once(texts, key=key, tokens=_tokenize(col("text"))),
        settings,
        False,
    )
    # The passage is where the colliding windows put the template, with a margin for inserted words.
    margin = shiftright("span", 2)
    start = greatest(col("offset") - col("template_offset") - margin, lit(0))
    passage = _shingles(F.slice("tokens", start + 1, col("span") + 2 * margin))
    matches = (
        windows.join(broadcast(index), "band_key")
        .join(broadcast(wanted), "template")
        .withColumn(
            "containment",
            F.size(array_intersect("shingles", passage)) / F.size("shingles"),
        )
        .filter(col("containment") >= min_containment)
        .groupBy("key", "license", "template")
        .agg(F.max("containment").alias("containment"))
        .groupBy("key")
        .agg(
            sort_array(
                collect_list(struct("license", "template", "containment"))
            ).alias("matches")
        )
    )
    found = coalesce("matches", array())
    return (
        texts.select(key.alias("key"))
        .join(matches, "key", "left")
        .select(
            "key.doc_id",
            array_distinct(found["license"]).alias("licenses"),
            found.alias("matches"),
        )
    )
