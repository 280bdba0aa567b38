"""Detect benchmark contamination, including copies with changed numbers, names or units, using only Spark built-ins.

Texts are normalised to templates in which numbers, names and units are typed placeholders (slots).
Sliding windows of the templates are joined on their hash. The matches of an item at one alignment in
a document must then fill the item's slots consistently: a repeated value always gets the same
replacement, and distinct names stay distinct. On the document side, only matching windows are shuffled.
A window shared by many items, such as an instruction, is joined only to items already matched by a rarer window.
The same applies to a window that is mostly placeholders, unless its values also match.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    inline,
    isnull,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from coppice.limits import ConfigLimit
from coppice.llm.frames import (
    BROADCAST_BYTES,
    SizedFrame,
    document_key,
    unused_column_name,
    lookup_join,
)
from coppice.operators.relational import salted_join, union_all
from coppice.sources.scratch import materialize

# A window shared by more than this many items is treated as common. Affects performance only, not results.
WINDOW_ITEMS = ConfigLimit("spark.coppice.windowItems", 16)

NUMBER, NAME, UNIT = SLOTS = ("<number>", "<name>", "<unit>")

# A token is a word, a number, one Chinese or Japanese character, or a unit symbol adjacent to a number.
_IDEOGRAPHS = r"぀-ヿ㐀-鿿"
TOKEN = rf"[\p{{L}}\p{{M}}&&[^{_IDEOGRAPHS}]]+|\d+(?:[.,]\d+)*+|[{_IDEOGRAPHS}]|[$€£¥](?=\d)|[%°](?<=\d.)"

# English numbers written as words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
""".split()

# Units of length, mass, volume, time, speed, money and proportion. Units that are also common words are excluded.
UNITS = """
    mm cm km ft meter meters metre metres centimeter centimeters kilometer kilometers kilometre kilometres
    inch inches foot feet yard yards mile miles
    mg kg lb lbs oz gram grams kilogram kilograms ounce ounces pound pounds ton tons
    ml liter liters litre litres pint pints gallon gallons
    seconds minute minutes hour hours day days week weeks month months year years mph kph
    $ € £ ¥ cent cents dollar dollars euro euros yen % ° percent degree degrees
""".split()

# Common English sentence starters, which are capitalised but are not names.
OPENERS = """
    an the this that these those each every all some no he she it we you they his her its our your their there
    what which who whom whose when where why how if after before while since because although then so and but or
    in on at by for from of to with as is are was were do does did has have had can could should would
    find compute calculate solve suppose assume given let write explain choose
""".split()


@dataclass(frozen=True)
class ContaminationCriteria:
    """Thresholds for deciding that a document contains a benchmark item.

    Matching windows of ``window`` tokens must cover the fraction ``share`` of the item, with the
    required token count clamped between ``least`` and ``enough``. An item shorter than ``least`` must
    be fully covered, and one shorter than a window is matched whole. Items with fewer than
    ``shortest`` tokens are skipped because they would match ordinary prose.
    """

    window: int = 8
    share: float = 0.4
    least: int = 13
    enough: int = 50
    shortest: int = 5

    def needed(self, n_tokens: Column) -> Column:
        """Return the number of covered tokens required for an item of length ``n_tokens``."""
        threshold = greatest(
            lit(self.least), F.least(ceil(n_tokens * self.share), lit(self.enough))
        )
        return F.least(threshold, n_tokens)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item (``item_id``, ``text``).

    The output columns are ``doc_id``, ``item_id``, ``coverage`` (the fraction of item tokens matched),
    ``first_token`` (0-based offset in the document) and ``substitutions``, a list of (slot, was, now)
    that is empty for an exact copy. Matching ignores punctuation, whitespace and conversion of the
    whole passage to lower or upper case. Null and empty texts on either side never match.
    Duplicate rows are reported once.
    """
    return _find_contamination_matches(docs, benchmark, criteria).select(
        "document.doc_id", "finding.*"
    )


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Add a ``contaminated`` flag and the best match's ``item_id``, ``coverage`` and ``reparameterised``.

    The best match has the highest coverage, with ties broken by the lowest item id. Clean documents
    get a null ``item_id`` and coverage 0.
    """
    finding_col = unused_column_name(docs, "finding")
    finding = col(finding_col)
    return (
        lookup_join(
            docs,
            document_key(),
            _find_best_matches(docs, benchmark, criteria),
            finding_col,
        )
        .withColumns(
            {
                "contaminated": finding.isNotNull(),
                "item_id": finding["item_id"],
                "coverage": coalesce(finding["coverage"], lit(0.0)),
                "reparameterised": coalesce(finding["reparameterised"], lit(False)),
            }
        )
        .drop(finding_col)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, leaving the columns unchanged."""
    finding_col = unused_column_name(docs, "finding")
    joined = lookup_join(
        docs, document_key(), _find_best_matches(docs, benchmark, criteria), finding_col
    )
    return joined.where(isnull(finding_col)).drop(finding_col)


def tokenize_with_templates(df: DataFrame) -> DataFrame:
    """Replace ``text`` with ``words`` (lower-case tokens) and ``template`` (the same tokens with placeholders)."""

    def to_template_token(token: Column, word: Column) -> Column:
        return (
            when(word.between("0", ":") | word.isin(NUMBER_WORDS), NUMBER)
            .when(word.isin(UNITS), UNIT)
            .when(
                (token != word) & ~word.isin(OPENERS) & token.rlike(r"^\p{Lu}\p{Ll}"),
                NAME,
            )
            .otherwise(word)
        )

    tokens = regexp_extract_all(coalesce("text", lit("")), lit(TOKEN), 0)
    tokenized = df.withColumn("text", tokens).withColumn(
        "words", transform("text", lambda token: lower(token))
    )
    return tokenized.withColumn(
        "template", zip_with("text", "words", to_template_token)
    ).drop("text")


def _explode_windows(tokenized: DataFrame, *kept: str) -> DataFrame:
    """Return one row per window of ``size`` tokens, with its 1-based ``start``, ``words``, ``template`` and template hash."""
    last_start = size("words") - col("size") + 1
    exploded = tokenized.withColumn(
        "start", explode(when(last_start > 0, sequence(lit(1), last_start)))
    )
    words, template = (
        F.slice(name, col("start"), col("size")) for name in ("words", "template")
    )
    return exploded.select(
        *kept,
        "start",
        words.alias("words"),
        template.alias("template"),
        xxhash64(template).alias("window"),
    )


def _build_item_windows(
    benchmark: DataFrame, criteria: ContaminationCriteria
) -> SizedFrame:
    """Build windows from each item's original and lower-cased text, since names are undetectable in lower case."""
    item = struct("item_id", xxhash64("text").alias("text_hash")).alias("item")
    items = tokenize_with_templates(
        benchmark.select(item, explode(array("text", lower("text"))).alias("text"))
    )
    items = items.withColumns(
        {
            "n_tokens": size("words"),
            "size": F.least(size("words"), lit(criteria.window)),
        }
    )
    windows = _explode_windows(items, "item", "n_tokens", "size").where(
        col("n_tokens") >= max(criteria.shortest, 1)
    )
    # A mostly-placeholder window (e.g. a row of numbers) is too generic to count alone unless its values also match.
    is_informative = 2 * size(
        F.filter("template", lambda token: token.isin(*SLOTS))
    ) <= col("size")
    windows = windows.withColumn("telling", is_informative).withColumnsRenamed(
        {"start": "item_start", "words": "item_words"}
    )
    return SizedFrame.store(
        windows.distinct(),
        "96 + 32L * size + 2L * octet_length(array_join(item_words, ''))",
    )


def _find_contamination_matches(
    docs: DataFrame, benchmark: DataFrame, criteria: ContaminationCriteria
) -> DataFrame:
    item_windows = _build_item_windows(benchmark, criteria)
    window_sizes = item_windows.rows.select(collect_set("size")).first()[0] or [
        criteria.window
    ]
    tokenized = tokenize_with_templates(
        docs.select(document_key().alias("document"), "text")
    )
    doc_windows = _explode_windows(
        tokenized.withColumn("size", explode(lit(window_sizes))), "document"
    ).drop("template")
    candidates = (
        _alignments(_match_windows(doc_windows, item_windows, criteria))
        .groupBy("document", "item", "n_tokens")
        .agg(
            size(_array_union_agg("covered")).alias("n_covered"),
            F.min("first_token").alias("first_token"),
            F.max(struct(size("covered"), "substitutions"))["substitutions"].alias(
                "substitutions"
            ),
        )
    )
    coverage = (col("n_covered") / col("n_tokens")).alias("coverage")
    return candidates.where(
        col("n_covered") >= criteria.needed(col("n_tokens"))
    ).select(
        "document",
        struct("item.item_id", coverage, "first_token", "substitutions").alias(
            "finding"
        ),
    )


def _match_windows(
    doc_windows: DataFrame, item_windows: SizedFrame, criteria: ContaminationCriteria
) -> DataFrame:
    """Return the matching windows of every (document, item) pair that could reach the coverage threshold.

    A deferred window is probed once, regardless of how many items contain it. Its hits are then joined
    only to items that match the document on another window. An item defers either its common windows or
    its uninformative ones (``telling`` is false), never both, since together they may be its only matches.
    """
    common = _deferred_windows(item_windows, criteria)
    uninformative = item_windows.rows.where("NOT telling").join(
        common, "item", "left_anti"
    )
    deferred = common.unionByName(uninformative)
    if deferred.isEmpty():
        return _join_windows(doc_windows, item_windows)
    seed_windows = item_windows.rows.join(deferred, ["item", "window"], "left_anti")
    seed_windows = seed_windows.unionByName(
        uninformative.withColumn("only_literal", lit(True)), allowMissingColumns=True
    )
    probes = materialize(
        seed_windows.unionByName(
            deferred.select("window").distinct(), allowMissingColumns=True
        )
    )
    hits = _join_windows(doc_windows, SizedFrame(probes, item_windows.n_bytes))
    hits = materialize(
        hits.where("only_literal IS NULL OR words = item_words").drop("only_literal")
    )
    seed_hits = hits.where("item IS NOT NULL")
    deferred_hits = hits.where("item IS NULL").select(*doc_windows.columns)
    candidates = salted_join(
        materialize(seed_hits.select("document", "item").distinct()),
        deferred,
        "item",
        "document",
    )
    return seed_hits.unionByName(candidates.join(deferred_hits, ["document", "window"]))


def _deferred_windows(
    item_windows: SizedFrame, criteria: ContaminationCriteria
) -> DataFrame:
    """Return the common windows of items that cannot reach the coverage threshold on common windows alone."""
    item_counts = (
        item_windows.rows.select("window", "item").distinct().groupBy("window").count()
    )
    common = SizedFrame.store(
        item_counts.where(
            col("count") > WINDOW_ITEMS.get(item_windows.rows.sparkSession)
        ),
        24,
    )
    if not common.n_bytes:
        return item_windows.rows.limit(0)
    shared_windows = lookup_join(
        item_windows.rows, col("window"), common, "n_items", spread=col("item")
    ).where("n_items IS NOT NULL")
    below_threshold = size(_array_union_agg(_item_span())) < criteria.needed(
        F.min("n_tokens")
    )
    deferrable_items = (
        shared_windows.groupBy("item")
        .agg(below_threshold.alias("too_few"))
        .where("too_few")
    )
    return materialize(
        shared_windows.join(deferrable_items, "item", "left_semi").drop("n_items")
    )


def _join_windows(doc_windows: DataFrame, item_windows: SizedFrame) -> DataFrame:
    """Broadcast-join a small benchmark; otherwise prefilter on broadcast hashes, one block per pass, and join the hits."""
    if item_windows.is_small:
        return doc_windows.join(item_windows.for_join(), "window")
    hashes = SizedFrame.store(item_windows.rows.select("window").distinct(), 16)
    n_blocks = math.ceil(
        hashes.n_bytes / max(BROADCAST_BYTES.get(doc_windows.sparkSession), 1024)
    )
    blocks = (
        hashes.rows.where(pmod("window", lit(n_blocks)) == block)
        for block in range(n_blocks)
    )
    hits = union_all(
        materialize(doc_windows.join(broadcast(block), "window", "left_semi"))
        for block in blocks
    )
    return salted_join(hits, item_windows.rows, "window", "document")


def _alignments(matches: DataFrame) -> DataFrame:
    """Compute the ``covered`` item tokens for each alignment (relative offset) of an item in a document.

    Windows with substituted values count only if all slots in the alignment are filled consistently.
    Those that are mostly placeholders also require an informative window in the alignment; if they fail
    either check, it is evaluated without them. Group size is bounded by the item's window count.
    """
    field_columns = {"slot": "template", "was": "item_words", "now": "words"}
    tokens = arrays_zip(
        *(col(column).alias(name) for name, column in field_columns.items())
    )
    span = _item_span()
    is_exact = col("words") == col("item_words")

    def aggregate_matches(condition: Column) -> Column:
        return struct(
            _array_union_agg(
                when(
                    condition,
                    F.filter(tokens, lambda token: token["slot"].isin(*SLOTS)),
                )
            ).alias("fillings"),
            _array_union_agg(when(condition, span)).alias("matched"),
            (F.min(when(condition, col("start"))) - 1).alias("first_token"),
        )

    alignments = matches.groupBy(
        "document", "item", "n_tokens", col("start") - col("item_start")
    ).agg(
        aggregate_matches(lit(True)).alias("whole"),
        aggregate_matches(col("telling") | is_exact).alias("firm"),
        _array_union_agg(when(is_exact, span)).alias("copied"),
        bool_or("telling").alias("telling"),
    )
    selected = when(
        col("telling") & _is_consistent_substitution(col("whole.fillings")),
        col("whole"),
    ).otherwise(col("firm"))
    return (
        alignments.select(
            "document", "item", "n_tokens", "copied", inline(array(selected))
        )
        .withColumns(
            {
                "covered": when(
                    _is_consistent_substitution(col("fillings")), col("matched")
                ).otherwise(col("copied")),
                "substitutions": sort_array(
                    F.filter(
                        "fillings", lambda binding: binding["was"] != binding["now"]
                    )
                ),
            }
        )
        .where(size("covered") > 0)
    )


def _is_consistent_substitution(bindings: Column) -> Column:
    name_bindings = F.filter(bindings, lambda binding: binding["slot"] == NAME)
    return _all_distinct(bindings["was"]) & _all_distinct(name_bindings["now"])


def _find_best_matches(
    docs: DataFrame, benchmark: DataFrame, criteria: ContaminationCriteria
) -> SizedFrame:
    ranked = struct(
        (-col("finding.coverage")).alias("rank"),
        "finding.item_id",
        "finding.coverage",
        (size("finding.substitutions") > 0).alias("reparameterised"),
    )
    return SizedFrame.store(
        _find_contamination_matches(docs, benchmark, criteria)
        .groupBy("document")
        .agg(F.min(ranked).alias("best")),
        96,
    )


def _item_span() -> Column:
    return sequence("item_start", col("item_start") + col("size") - 1)


def _array_union_agg(arrays: Column | str) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def _all_distinct(values: Column) -> Column:
    return size(array_distinct(values)) == size(values)
