"""Detect licence statements using word-bigram Dice similarity and built-in Spark functions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_prepend,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    forall,
    greatest,
    inline,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from typeshift.llm.execution import select_text_bytes
from typeshift.llm.license_templates import (
    ALL_RIGHTS_RESERVED_ID,
    TEMPLATES,
    LicenseTemplate,
)
from typeshift.runtime import nested_literal, create_local_table

# Prevents rounding errors from pruning a template that is exactly at the threshold.
FLOAT_TOLERANCE = 1e-9
# A version number is a single word, and "2.0" is normalised to "2".
_WORD_PATTERN = (
    r"([\p{L}\p{N}]++(?:(?<=\d)\.[1-9]\d*+)?+)(?:(?<=\d)\.0++(?![\p{L}\p{N}]))?+"
)
# The second group is non-empty if the word ends a line or a sentence.
_WORD_WITH_TERMINATOR_PATTERN = _WORD_PATTERN + r"((?:[^\p{L}\p{N}]*?(?:\n|[.!?;]\s))?)"
# Captures each licence in an SPDX expression, excluding version-range suffixes and exceptions.
_SPDX_TAG = "spdx-license-identifier:"
_SPDX_OPERAND_PATTERN = (
    rf"(?:{_SPDX_TAG}|\G(?!\A)[ \t)]++(?:or|and)\b)[ \t(]*+"
    r"([\w.-]+?)(?:-only|-or-later|\+)?(?![\w.+-])(?: with [\w.-]++)?"
)
# "t" comes from tokenizing contractions that end in "n't".
NEGATIONS = ("not", "no", "never", "nor", "t")
# Chunk size, in words, for comparing overlapping matches. Does not affect the results.
CHUNK_WORDS = 64


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    min_dice: float = 0.8,
) -> DataFrame:
    """Return one row per ``doc_id`` in ``documents``, with the licences detected in its ``text``.

    Every span of consecutive sentences or lines is compared with the templates, up to the maximum
    length that could match without repeated bigrams. Case, punctuation, comment markers and the
    spelling of "licence" are ignored, and SPDX expressions are split into individual licences. A
    passage matches a template if the Dice coefficient of their word-bigram sets is at least
    ``min_dice`` and it contains the template's version and short name. Each passage is assigned the
    licence of its most similar template, unless a match with more shared bigrams covers most of it.
    For example, a 3-clause BSD notice is not also reported as 2-clause BSD.

    ``licenses`` is the sorted list of detected licences, and ``denied`` lists those whose passage
    contains a negation absent from the template. ``license``, ``dice`` and the normalised
    ``passage`` describe the best non-negated match, if any. "All rights reserved" is chosen as the
    best match only when there is no other.

    Ties are broken by licence, then by passage, in ascending order. Null and empty texts have no
    matches. Long texts are scanned in full, in linear time. Rows with the same id, including null,
    are treated as parts of one document. Other columns are ignored regardless of their names. Empty
    input returns an empty result.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    profiles = _build_template_profiles(documents.sparkSession, templates, min_dice)
    texts = select_text_bytes(documents)
    matches = _select_best_matches(
        _match_passages(_find_candidates(texts, profiles), min_dice)
    )
    rows = matches.unionByName(texts.select("doc_id"), allowMissingColumns=True)
    sort_key = (
        f"struct(license = '{ALL_RIGHTS_RESERVED_ID}', rank, license, passage, dice)"
    )
    per_document = rows.groupBy("doc_id").agg(
        expr(f"min({sort_key}) FILTER (WHERE NOT negated) AS best"),
        expr("sort_array(collect_set(license) FILTER (WHERE NOT negated)) AS licenses"),
        expr("sort_array(collect_set(license) FILTER (WHERE negated)) AS denied"),
    )
    best_match_cols = "best.license", "best.dice", "best.passage"
    return per_document.select("doc_id", *best_match_cols, "licenses", "denied")


def _build_template_profiles(
    spark: SparkSession, templates: Sequence[LicenseTemplate], min_dice: float
) -> DataFrame:
    """Compute each template's bigrams and the criteria used to prefilter passages.

    A passage can reach ``min_dice`` only if it shares at least ``smallest`` bigrams, so it must
    contain one of any ``size - smallest + 1`` template bigrams (prefix filtering). The longest are
    used as these ``keys`` because they are rare in ordinary prose. A passage may have at most
    ``max_words`` words and must contain all ``required`` words: those that include a digit or also
    appear in the licence identifier.
    """
    templates_df = create_local_table(spark, templates, "license string, text string")
    words = _extract_words(_normalise_text(col("text")))
    keyed_bigrams = _map_bigrams(
        words,
        lambda a, b: struct(-length(a) - length(b), xxhash64(a, b).alias("bigram")),
    )
    templates_df = templates_df.withColumn(
        "wording", array_distinct(sort_array(keyed_bigrams)["bigram"])
    )
    size = F.size("wording")
    ratio = min_dice / (2 - min_dice)
    min_overlap = ceil(size * ratio - FLOAT_TOLERANCE).cast("int")
    id_words = _extract_words(lower("license"))
    return templates_df.select(
        "license",
        "wording",
        min_overlap.alias("smallest"),
        (floor((F.size(words) - 1) / ratio + FLOAT_TOLERANCE) + 1)
        .cast("int")
        .alias("max_words"),
        F.slice("wording", 1, size - min_overlap + 1).alias("keys"),
        F.filter(words, lambda w: w.rlike(r"\d") | array_contains(id_words, w)).alias(
            "required"
        ),
        array_except(lit(list(NEGATIONS)), words).alias("negations"),
    )


def _find_candidates(texts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Pair each text's ``words``, ``bigrams`` and ``cuts`` with every template it could match.

    ``cuts[n]`` is true if a passage can start or end just before word ``n``.
    """
    rows = [row.asDict() for row in profiles.filter("smallest > 0").collect()]
    template_bigrams = nested_literal(
        sorted({bigram for row in rows for bigram in row["wording"]}), "array<long>"
    )

    def may_match(template: Column) -> Column:
        overlap = F.size(array_intersect(template.wording, "shared"))
        has_required = forall(
            template.required, lambda word: array_contains("words", word)
        )
        return (
            (F.size("shared") >= template.smallest)
            & (overlap >= template.smallest)
            & has_required
        )

    candidates = F.filter(
        nested_literal(rows, f"array<{profiles.schema.simpleString()}>"), may_match
    )
    terminators = regexp_extract_all(
        concat("text", lit("\n")), lit(_WORD_WITH_TERMINATOR_PATTERN), 2
    )
    boundaries = array_prepend(
        transform(terminators, lambda terminator: terminator != ""), True
    )
    return (
        texts.select(
            "doc_id",
            _evaluate_once(_normalise_text(col("text").cast("string"))).alias("text"),
        )
        .withColumn("words", _evaluate_once(_extract_words(col("text"))))
        .withColumn(
            "bigrams",
            _evaluate_once(_map_bigrams(col("words"), lambda a, b: xxhash64(a, b))),
        )
        .withColumn(
            "shared", _evaluate_once(array_intersect("bigrams", template_bigrams))
        )
        .withColumn("possible", _evaluate_once(candidates))
        .filter("size(possible) > 0")
        .withColumn("cuts", _evaluate_once(boundaries))
        .withColumn("digest", xxhash64("text"))
        .select("doc_id", "digest", "words", "bigrams", "cuts", inline("possible"))
    )


def _match_passages(candidates: DataFrame, min_dice: float) -> DataFrame:
    """Return the matching passages, as word offsets from ``start`` to ``stop`` (exclusive).

    The search expands around each key bigram only as far as the length bounds allow.
    """
    key_positions = (
        "filter(sequence(0, size(bigrams) - 1), n -> array_contains(keys, bigrams[n]))"
    )
    # Generate each span only from its first key bigram, so it is scored once.
    min_start = "greatest(0, get(places, number - 1) + 1, place + 2 - max_words)"
    stops = "sequence(place + 2, least(start + max_words, size(words)))"
    spans = f"""flatten(transform(
        filter(sequence({min_start}, place), start -> cuts[start]),
        start -> transform(
            filter({stops}, stop -> cuts[stop] AND stop - start > smallest),
            stop -> named_struct('start', start, 'stop', stop))))"""
    span_bigrams = (
        "array_distinct(transform(sequence(run.start, run.stop - 2), n -> bigrams[n]))"
    )
    scored_spans = f"""transform({spans}, run -> transform(array({span_bigrams}), own -> named_struct(
        'start', run.start, 'stop', run.stop, 'n_both', size(own) + size(wording),
        'n_shared', size(array_intersect(own, wording))))[0])"""
    similar_spans = (
        f"filter({scored_spans}, run -> 2 * run.n_shared / run.n_both >= {min_dice}D)"
    )
    span_words = "transform(sequence(run.start, run.stop - 1), n -> words[n])"
    matches = f"transform({similar_spans}, run -> named_struct('run', run, 'own', {span_words}))"
    return (
        candidates.withColumn("places", _evaluate_once(expr(key_positions)))
        .selectExpr(
            "doc_id",
            "digest",
            "license",
            "required",
            "negations",
            f"inline(flatten(transform(places, (place, number) -> {matches})))",
        )
        .filter("size(array_except(required, own)) = 0")
        .selectExpr(
            "doc_id",
            "digest",
            "license",
            "run.*",
            "2 * run.n_shared / run.n_both AS dice",
            "array_join(own, ' ') AS passage",
            "arrays_overlap(own, negations) AS negated",
        )
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Select the best match per passage, then drop weaker or partial overlapping matches."""
    best = expr(
        "min(struct(-dice AS rank, license, negated, n_shared, passage, dice)) AS best"
    )
    passages = matches.groupBy("doc_id", "digest", "start", "stop").agg(best)
    is_more_similar = (
        "rival.best.license = own.best.license AND rival.best.dice > own.best.dice"
    )
    is_more_complete = "array(rival.best.n_shared, rival.best.dice) > array(own.best.n_shared, own.best.dice)"
    return _suppress_overlapping_matches(
        _suppress_overlapping_matches(passages, is_more_similar), is_more_complete
    ).select("doc_id", "best.*")


def _suppress_overlapping_matches(passages: DataFrame, is_better: str) -> DataFrame:
    """Drop passages that are more than half covered by a better match.

    ``is_better`` is a SQL predicate that is true when passage ``rival`` outranks passage ``own``.
    """
    chunk_id = expr(
        f"explode(sequence(start DIV {CHUNK_WORDS}, stop DIV {CHUNK_WORDS}))"
    )
    chunks = passages.withColumn("stretch", chunk_id).groupBy(
        "doc_id", "digest", "stretch"
    )
    chunks = chunks.agg(collect_list(struct("start", "stop", "best")).alias("near"))
    # A match that covers most of a passage also covers its midpoint, so check only that chunk.
    unsuppressed = f"""filter(near, own -> (own.start + own.stop) DIV {2 * CHUNK_WORDS} = stretch
        AND NOT exists(near, rival -> {is_better} AND own.stop - own.start
            < 2 * (least(own.stop, rival.stop) - greatest(own.start, rival.start))))"""
    return chunks.selectExpr("doc_id", "digest", f"inline({unsuppressed})")


def _evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so the optimizer does not inline it into later filters."""
    return explode(array(value))


def _normalise_text(text: Column) -> Column:
    def expand_spdx_expressions(normalised: Column) -> Column:
        expanded = regexp_replace(
            normalised, _SPDX_OPERAND_PATTERN, f"\n{_SPDX_TAG} $1\n"
        )
        return when(normalised.contains(_SPDX_TAG), expanded).otherwise(normalised)

    normalised = replace(lower(text), lit("licence"), lit("license"))
    return transform(array(normalised), expand_spdx_expressions)[0]


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD_PATTERN), 1)


def _map_bigrams(words: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Apply ``combine`` to each pair of adjacent words."""
    n_pairs = greatest(F.size(words) - 1, lit(0))
    return zip_with(F.slice(words, 1, n_pairs), F.slice(words, 2, n_pairs), combine)
