"""Exact and near-duplicate line removal across a corpus.

Near duplicates are found with a segment-partition join (Li et al. 2011, "Pass-Join"). If a line is
split into ``edits + 1`` segments, at least one is unchanged after ``edits`` edits, and its offset
shifts by a bounded amount. Each line is therefore indexed by its segments and probes the index with
a few of its own substrings.

For most lines, only hashes are shuffled. Text is joined back only for the few candidates that share
a segment. A filter on finer sub-segments then prunes candidates that have little else in common,
such as lines generated from the same template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.llm.columns import (
    INPUT_ROW_COLUMN,
    WORD_PATTERN,
    block_count,
    explode_block_ids,
    let,
    null_to_empty,
    unpack_row,
    pack_row,
)
from tallywick.llm.edit_distance import (
    char_histogram,
    histogram_distance,
    within_edit_distance,
)
from tallywick.llm.staging import join_skewed_aggregate, settle
from tallywick.operators.joins import join_group_summary

_DOCUMENT_KEY = ["doc_id", "text_hash"]
_LINE_KEY = [*_DOCUMENT_KEY, "number"]
_FINGERPRINT_COLUMNS = ["first_half", "second_half"]
_BAND_WIDTH_PER_EDIT = 8
_PIECES_PER_SEGMENT, _SHORTEST_PIECE = 4, 8


def dedup_lines(
    docs: DataFrame, edits: int = 2, min_length: int = 32, block_chars: int = 1 << 18
) -> DataFrame:
    """Remove duplicate lines from ``text``, and add ``n_lines``, ``n_exact`` and ``n_near``.

    Lines are split on ``\\n``, compared after trimming whitespace, and ordered by ``doc_id`` and
    position. A line is removed if it equals an earlier one (``n_exact``), or otherwise if it is
    within ``edits`` edits of any earlier one and both have at least ``min_length`` characters
    (``n_near``). Blank lines are kept and not counted.

    Every row is returned, even if all its lines are removed, and null text stays null. Null ids sort
    first. Rows with the same id are ordered by text hash; if the hash also matches, they are treated
    as one document and get the same result.

    Lines that share a segment, and lines that probe for it, are split into blocks of at most
    ``block_chars``, and the block pairs are compared in parallel across the cluster. Buckets are
    never truncated, so the result is exact.
    """
    deduped = _with_deduplicated_text(docs, edits, min_length, block_chars)
    updated_columns = ["text", "n_lines", "n_exact", "n_near"]
    return unpack_row(deduped, **{name: F.col("new")[name] for name in updated_columns})


def drop_repeated_lines(
    docs: DataFrame, edits: int = 2, min_length: int = 32, block_chars: int = 1 << 18
) -> DataFrame:
    """Apply ``dedup_lines``, keeping only the input columns and dropping rows that lost every line."""
    deduped = _with_deduplicated_text(docs, edits, min_length, block_chars)
    had_lines = null_to_empty(F.col(INPUT_ROW_COLUMN)["text"]).rlike(WORD_PATTERN)
    has_lines = F.array_size("first") > F.array_size("near")
    return unpack_row(deduped.filter(has_lines | ~had_lines), text=F.col("new.text"))


def _with_deduplicated_text(
    docs: DataFrame, edits: int, min_length: int, block_chars: int
) -> DataFrame:
    key_columns = ["doc_id", F.xxhash64("text").alias("text_hash")]
    texts = docs.select(*key_columns, "text")
    first_occurrences = settle(_find_first_occurrences(texts, edits, min_length))
    candidates_by_doc = settle(
        _find_candidate_lines(first_occurrences, edits, block_chars)
    )
    candidates = settle(_attach_line_text(candidates_by_doc, texts))
    near_duplicates = _near_repeats(settle(_prune_candidates(candidates, edits)), edits)
    line_numbers = settle(
        first_occurrences.select("place.*", F.lit(False).alias("near"))
        .unionByName(near_duplicates.select("place.*", F.lit(True).alias("near")))
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            F.collect_list(F.when(~F.col("near"), F.col("number"))).alias("first"),
            F.collect_set(F.when(F.col("near"), F.col("number"))).alias("near"),
        )
    )
    joined = join_group_summary(
        docs.select(*key_columns, pack_row()), line_numbers, _DOCUMENT_KEY
    )
    return joined.withColumn(
        "new",
        let(F.split(F.col(INPUT_ROW_COLUMN)["text"], "\n"), _remove_duplicate_lines),
    )


def segment_keys(line: Column, length: Column, edits: int) -> Column:
    """Return the hashes of the line's ``edits + 1`` segments, followed by its other probe keys.

    Lines in the same narrow length band use the same segment size, which avoids a separate set of
    probes for each length. Half of the segments are anchored to the start of the line and half to
    the end. A segment that is ``n`` segments away from its anchor is probed at shifts of up to ``n``
    characters in either direction.
    """

    def hash_segment(band: Column, segment: int, shift: int) -> Column:
        size = F.floor(band / (edits + 1))
        start = (
            segment * size
            if 2 * segment <= edits
            else length - (edits + 1 - segment) * size
        )
        return F.xxhash64(
            band, F.lit(segment), _substring_bytes(line, length, start + shift, size)
        )

    def band_keys(band: Column) -> Column:
        shifts = sorted(range(-edits, edits + 1), key=abs)
        probes = [
            (n, shift)
            for shift in shifts
            for n in range(abs(shift), edits + 1 - abs(shift))
        ]
        return F.array(
            *(hash_segment(band, segment, shift) for segment, shift in probes)
        )

    lower, current, upper = _length_bands(length, edits)
    adjacent_keys = F.when(
        lower != upper, band_keys(lower + upper - current)
    ).otherwise(F.array())
    return F.array_distinct(F.concat(band_keys(current), adjacent_keys))


def _length_bands(length: Column, edits: int) -> list[Column]:
    """Return the band lower bounds for ``length - edits``, ``length`` and ``length + edits``."""
    width = _BAND_WIDTH_PER_EDIT * max(edits, 1)
    return [F.floor((length + delta) / width) * width for delta in (-edits, 0, edits)]


def _strip_whitespace(line: Column) -> Column:
    # Trimming the end scans the whole line, so check the last byte first.
    whitespace = F.lit(" \t\r\f\v")
    last_byte = F.substring(line.cast("binary"), -1, 1)
    return F.when(last_byte <= b" ", F.btrim(line, whitespace)).otherwise(
        F.ltrim(line, whitespace)
    )


def _substring_bytes(
    line: Column, length: Column, start: Column, size: Column
) -> Column:
    """Return the bytes of ``size`` characters from ``start``, slicing ASCII directly to avoid a scan."""
    span = ((start + 1).cast("int"), size.cast("int"))
    data = line.cast("binary")
    char_slice = F.substr(line, *span).cast("binary")
    return F.when(length == F.octet_length(line), F.substr(data, *span)).otherwise(
        char_slice
    )


def _find_first_occurrences(texts: DataFrame, edits: int, min_length: int) -> DataFrame:
    """Return one row per distinct line, with its first position (``place``) and segment ``keys``."""
    lines = F.posexplode(F.transform(F.split("text", "\n"), _strip_whitespace)).alias(
        "number", "line"
    )
    line, length = F.col("line"), F.col("length")
    return (
        texts.select(*_DOCUMENT_KEY, lines)
        .filter(line != "")
        .withColumn("length", F.length(line))
        .select(
            *(
                F.xxhash64(F.lit(name), line).alias(name)
                for name in _FINGERPRINT_COLUMNS
            ),
            F.struct(*_LINE_KEY).alias("place"),
            length,
            F.when(length >= min_length, segment_keys(line, length, edits)).alias(
                "keys"
            ),
        )
        .groupBy(*_FINGERPRINT_COLUMNS)
        .agg(
            F.min("place").alias("place"),
            *(F.first(c).alias(c) for c in ("length", "keys")),
        )
        .select(
            F.monotonically_increasing_id().alias("line_id"), "place", "length", "keys"
        )
    )


def _find_candidate_lines(
    first_occurrences: DataFrame, edits: int, block_chars: int
) -> DataFrame:
    """Return, per document, the lines that share a key with another line, and their ``buckets``."""
    entries = first_occurrences.select(
        "line_id", "length", F.posexplode("keys").alias("rank", "key")
    )
    entries = entries.withColumn("indexed", F.col("rank") <= edits)
    indexed_chars = F.sum(F.when(F.col("indexed"), F.col("length")))
    shared_keys = (
        entries.groupBy("key")
        .agg(
            F.count("*").alias("lines"),
            block_count(indexed_chars, block_chars).alias("index_blocks"),
            block_count(F.sum("length"), block_chars).alias("probe_blocks"),
        )
        .filter((F.col("lines") > 1) & (F.col("index_blocks") > 0))
    )
    bucket = F.struct("key", "indexed", "index_blocks", "probe_blocks")
    return (
        join_skewed_aggregate(entries, shared_keys, "key")
        .groupBy("line_id")
        .agg(F.collect_list(bucket).alias("buckets"))
        .join(first_occurrences.select("line_id", "place.*"), "line_id")
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.collect_list(F.struct("line_id", "number", "buckets")).alias("wanted"))
    )


def _attach_line_text(candidates_by_doc: DataFrame, texts: DataFrame) -> DataFrame:
    def add_text(lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda x: x.withField("text", _strip_whitespace(F.get(lines, x["number"]))),
        )

    return (
        join_group_summary(texts, candidates_by_doc, _DOCUMENT_KEY)
        .filter(F.col("wanted").isNotNull())
        .select(*_DOCUMENT_KEY, F.inline(let(F.split("text", "\n"), add_text)))
        .withColumn("length", F.length("text"))
    )


def _prune_candidates(candidates: DataFrame, edits: int) -> DataFrame:
    """Drop unmatchable candidates and pack the fields needed for comparison into a ``line`` struct."""
    position = F.struct(*_LINE_KEY)
    histogram = char_histogram(F.col("text"))
    line = F.struct(position.alias("place"), "length", histogram.alias("tally"), "text")
    matchable = candidates.join(
        _find_unmatchable_lines(candidates, edits), "line_id", "left_anti"
    )
    return matchable.select(line.alias("line"), "buckets")


def _find_unmatchable_lines(lines: DataFrame, edits: int) -> DataFrame:
    """Find lines with more than ``edits`` sub-segments that no other line has at a nearby offset."""
    lower, current, upper = _length_bands(F.col("length"), edits)
    band = F.col("band")
    piece = F.col("piece")
    shift = F.col("shift")
    size = F.greatest(
        F.floor(band / ((edits + 1) * _PIECES_PER_SEGMENT)), F.lit(_SHORTEST_PIECE)
    )
    text = _substring_bytes(F.col("text"), F.col("length"), piece * size + shift, size)
    is_unique = F.bool_or((band == current) & (shift == 0)) & (
        F.min("line_id") == F.max("line_id")
    )
    return (
        lines.withColumn("band", F.explode(F.array_distinct(F.array(lower, upper))))
        .withColumn("piece", explode_block_ids(F.floor(band / size)))
        .withColumn("shift", F.explode(F.sequence(F.lit(-edits), F.lit(edits))))
        .filter(band >= size)
        .groupBy(F.xxhash64(band, piece, text))
        .agg(F.min("line_id").alias("line_id"), is_unique.alias("unique"))
        .filter(F.col("unique"))
        .groupBy("line_id")
        .count()
        .filter(F.col("count") > edits)
        .select("line_id")
    )


def _near_repeats(contenders: DataFrame, edits: int) -> DataFrame:
    """Return the positions of lines that are near duplicates of an earlier line.

    The search within each block stops at the first match.
    """
    entries = contenders.select("line", F.inline("buckets"))

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        block = F.pmod(F.xxhash64("line.place"), f"{side}_blocks").alias(side)
        replicated = df.select(
            "*",
            block,
            explode_block_ids(F.col(f"{other_side}_blocks")).alias(other_side),
        )
        return replicated.select(
            F.struct("key", "index", "probe").alias("tile"), "line"
        )

    probes = assign_tiles(entries, "probe", "index")
    index = (
        assign_tiles(entries.filter("indexed"), "index", "probe")
        .groupBy("tile")
        .agg(F.sort_array(F.collect_list("line")))
        .toDF("index_tile", "others")
    )
    line = F.col("line")

    def is_earlier_match(other: Column) -> Column:
        # A substitution changes two histogram counts; an insertion or deletion changes one count
        # and the length.
        length_diff = F.abs(line["length"] - other["length"])
        return (
            (length_diff <= edits)
            & (
                histogram_distance(line["tally"], other["tally"]) + length_diff
                <= 2 * edits
            )
            & (other["place"] < line["place"])
            & within_edit_distance(line["text"], other["text"], edits)
        )

    same_tile = F.col("tile") == F.col("index_tile")
    duplicates = probes.join(
        index, same_tile & F.exists("others", is_earlier_match), "left_semi"
    )
    return duplicates.select("line.place")


def _remove_duplicate_lines(lines: Column) -> Column:
    first_indices, near_indices = (
        F.coalesce(name, F.array()) for name in ("first", "near")
    )

    def build_result(blank_indices: Column) -> Column:
        kept_indices = F.sort_array(
            F.concat(blank_indices, F.array_except(first_indices, near_indices))
        )
        n_lines = F.coalesce(
            F.array_size(lines) - F.array_size(blank_indices), F.lit(0)
        ).cast("long")
        return F.struct(
            F.array_join(
                F.transform(kept_indices, lambda i: F.get(lines, i)), "\n"
            ).alias("text"),
            n_lines.alias("n_lines"),
            (n_lines - F.size(first_indices)).alias("n_exact"),
            F.size(near_indices).cast("long").alias("n_near"),
        )

    blank_indices = F.transform(
        lines, lambda line, i: F.when(_strip_whitespace(line) == "", i)
    )
    return let(F.array_compact(blank_indices), build_result)
