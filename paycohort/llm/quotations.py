"""Quote-based message threading and chat formatting, using only DataFrame functions.

A reply's parent is the message it quotes. Quoted passages at every nesting level are normalised,
hashed and joined to the earliest messages containing them. Replies are then threaded and formatted
with their quotes stripped. Most replies quote a full message, which matches on a single hash; only
the rest fall back to line and sentence matching. No step collects a whole conversation in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paycohort.llm.corpus import deduplicate_by_id
from paycohort.operators.ordering import add_running_totals
from paycohort.operators.skew import salted_join_min
from paycohort.runtime import checkpoint_to_shared_dir, scratch_table

TURN_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
# A shorter line or sentence, such as "Yes.", is used for matching only if it is the entire passage.
MIN_UNIT_CHARS = 12

_CODE_FENCE = r"(?dm)^(?=```)"
_QUOTED_LINE = r"(?dm)^[ \t]*+>.*+\n?"
_ATTRIBUTION = (
    r"(?dm)^(?=.*+(?<=: ?)\n\s*+>).*\b(?:wrote|writes|schrieb|a écrit|escribió).*+\n"
)


def thread_messages(messages: DataFrame) -> DataFrame:
    """Link messages (`conv_id`, `turn`, `role`, `text`) to the messages they quote and assign a reply order.

    Returns one row per message, with quoted lines and their "... wrote:" attributions stripped from `text`.
    Fenced code is never treated as a quote. `reply_to` is the turn of the first earlier message in the
    conversation whose full text matches the outermost quote. The fallback is the earlier message with the
    most overlap at the outermost level that has a match, with ties going to the latest. Quotes may be
    partial, re-wrapped, or differ in case and punctuation. A message with no matched quote starts a
    `thread`, identified by its turn. `position` is the zero-based index within the conversation, ordered
    by thread, reply `depth` and turn.

    Null `conv_id` values form one conversation, null turns sort last, null roles stay null and null text is
    treated as empty. Texts are not truncated. Duplicate rows are dropped, and distinct rows that share a
    turn are ordered by hash. Other columns are ignored, and empty input returns no rows. `messages` is
    scanned at most twice.
    """
    parsed = _parse_messages(messages)
    outer_quote_hash = F.when(
        F.size("quotes") > 0, _fingerprint(F.col("quotes")[0]["passage"])
    )
    fingerprinted = checkpoint_to_shared_dir(
        parsed.withColumns(
            {"said": _fingerprint("text"), "quoted": outer_quote_hash}
        ).drop("quotes")
    )

    parents = scratch_table(_match_full_quotes(fingerprinted))
    unmatched_ids = parents.filter(F.isnull("parent")).select("id")
    if not unmatched_ids.isEmpty():
        parents = parents.filter(F.isnotnull("parent")).union(
            _match_partial_quotes(unmatched_ids, fingerprinted, parsed)
        )
    replies = _with_thread_roots(parents)

    threaded = (
        fingerprinted.select("id")
        .distinct()
        .join(replies, "id", "left")
        .select(
            "id",
            "id.conv_id",
            F.coalesce("root", "id").alias("root"),
            F.coalesce("depth", F.lit(0)).alias("depth"),
            F.col("parent.turn").alias("reply_to"),
        )
    )
    ordered = add_running_totals(
        threaded, ["root", "depth", "id"], {"messages": F.lit(1)}, ["conv_id"]
    )
    return ordered.join(deduplicate_by_id(fingerprinted, F.lit(0)), "id").select(
        "conv_id",
        (F.col("running_messages") - 1).alias("position"),
        "id.turn",
        "role",
        F.col("root.turn").alias("thread"),
        "reply_to",
        "depth",
        "text",
    )


def build_transcripts(
    threaded: DataFrame, messages_per_part: int = 64, template: str = TURN_TEMPLATE
) -> DataFrame:
    """Format the output of `thread_messages` as one transcript per conversation and `part`, in reply order.

    Conversations are split into parts of up to `messages_per_part` messages. `turns` lists each reply as
    `turn>parent_turn`. The template takes a role (`unknown` if null) and a text.
    """
    formatted = F.format_string(template, F.coalesce("role", F.lit("unknown")), "text")
    link = F.concat_ws(
        ">", F.coalesce(F.col("turn").cast("string"), F.lit("?")), "reply_to"
    )
    entry = F.struct("position", link.alias("link"), formatted.alias("written"))
    parts = threaded.groupBy(
        "conv_id", F.floor(F.col("position") / messages_per_part).alias("part")
    ).agg(
        F.count("*").alias("n_messages"),
        F.count_if(F.col("depth") > 0).alias("n_replies"),
        F.sort_array(F.collect_list(entry)).alias("entries"),
    )
    transcript_columns = {
        "turns": F.array_join("entries.link", ","),
        "text": F.array_join("entries.written", ""),
    }
    return parts.withColumns(transcript_columns).drop("entries")


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Parse messages into `id`, `role`, unquoted `text` and `quotes` (one `passage` per `level`, outermost first)."""

    def strip_quotes(segment: Column, index: Column) -> Column:
        stripped = F.regexp_replace(segment, f"{_ATTRIBUTION}|{_QUOTED_LINE}", "")
        return F.when(index % 2 == 0, stripped).otherwise(segment)

    def with_quote_level(line: Column) -> Column:
        level = F.regexp_count(F.regexp_extract(line, r"^[ \t>]*+", 0), F.lit(">"))
        return F.struct(level.alias("level"), line.alias("text"))

    def build_passage(level: Column) -> Column:
        lines = F.filter("lines", lambda line: line["level"] == level)
        return F.struct(
            level.alias("level"), F.array_join(lines["text"], "").alias("passage")
        )

    message_id = F.struct(
        "conv_id",
        F.isnull("turn"),
        "turn",
        F.xxhash64(F.isnull("role"), "role", "text"),
    )
    # Split on code fences so that prose is at even indices and code at odd indices.
    segments = F.split(
        F.concat_ws("", F.lit("\n"), F.regexp_replace("text", r"\r\n?", "\n")),
        _CODE_FENCE,
    )
    prose = F.array_join(F.filter("segments", lambda _, index: index % 2 == 0), "")
    quoted_lines = F.regexp_extract_all(
        F.regexp_replace(prose, _ATTRIBUTION, ""), F.lit(_QUOTED_LINE), 0
    )
    return (
        messages.select(message_id.alias("id"), "role", segments.alias("segments"))
        .withColumn("lines", F.transform(quoted_lines, with_quote_level))
        .select(
            "id",
            "role",
            F.btrim(
                F.array_join(F.transform("segments", strip_quotes), ""), F.lit(" \t\n")
            ).alias("text"),
            F.transform(
                F.sort_array(F.array_distinct("lines.level")), build_passage
            ).alias("quotes"),
        )
    )


def _fingerprint(passage: Column | str) -> Column:
    """Hash the passage's lowercased letters and digits."""
    return F.xxhash64(
        F.lower(F.regexp_replace(F.replace(passage, F.lit(" ")), r"[^\p{L}\p{N}]+", ""))
    )


def _match_full_quotes(fingerprinted: DataFrame) -> DataFrame:
    """Return each quoting message's `id`, with a `parent` if its outermost quote matches a full earlier message."""

    def build_join_key(hash_column: str) -> Column:
        return F.struct("id.conv_id", F.col(hash_column).alias("hash")).alias("unit")

    sources = fingerprinted.filter(F.col("said") != _fingerprint(F.lit(""))).select(
        build_join_key("said"), F.col("id").alias("source")
    )
    matches = salted_join_min(
        fingerprinted.filter(F.isnotnull("quoted")).select(
            "id", build_join_key("quoted")
        ),
        sources,
        "unit",
        "id",
    )
    return matches.select(
        "id", F.when(F.col("source") < F.col("id"), F.col("source")).alias("parent")
    ).distinct()


def _match_partial_quotes(
    unmatched_ids: DataFrame, fingerprinted: DataFrame, parsed: DataFrame
) -> DataFrame:
    """Return `id` and `parent` for the unmatched messages that quote part of an earlier message at any level."""
    conversation_key = F.struct("id.conv_id").alias("conversation")
    target_conversations = unmatched_ids.select(
        conversation_key, F.lit(True).alias("is_searched")
    )
    texts = salted_join_min(
        fingerprinted.select("id", "text", conversation_key),
        target_conversations,
        "conversation",
        "id",
    )
    bodies = texts.filter("is_searched").select(
        "id", F.lit(0).alias("level"), F.col("text").alias("passage")
    )
    quotes = parsed.join(unmatched_ids, "id", "left_semi").select(
        "id", F.inline_outer("quotes")
    )

    units = checkpoint_to_shared_dir(_units(bodies.union(quotes)))
    source_units = units.filter("level = 0").select("unit", F.col("id").alias("source"))
    quoted_units = units.filter("level > 0")
    matches = salted_join_min(quoted_units, source_units, "unit", "id").filter(
        "source < id"
    )
    overlaps = matches.groupBy("id", "level", "source").agg(
        F.sum("chars").alias("chars")
    )
    return overlaps.groupBy("id").agg(
        F.max_by("source", F.struct(-F.col("level"), "chars", "source")).alias("parent")
    )


def _units(passages: DataFrame) -> DataFrame:
    """Hash the passages, lines and sentences of each message's body (`level` 0) and quotes (`level` 1 and up)."""
    # Only letters and digits are hashed, but line and sentence delimiters are kept until after splitting.
    normalised = F.lower(
        F.regexp_replace(F.replace("passage", F.lit(" ")), r"[^\p{L}\p{N}\n.!?]+", "")
    )
    lines = F.split(F.regexp_replace("normal", "[.!?]", ""), "\n")
    fragments = F.array_union(
        "lines", F.split(F.replace("normal", F.lit("\n")), "[.!?]")
    )
    exploded = (
        passages.withColumn("normal", normalised)
        .withColumn("lines", lines)
        .select(
            "id",
            "level",
            F.posexplode_outer(F.array_prepend(fragments, F.array_join("lines", ""))),
        )
    )
    hashed = exploded.withColumnRenamed("col", "normal").select(
        "id",
        "level",
        F.length("normal").alias("chars"),
        F.struct("id.conv_id", F.xxhash64("normal")).alias("unit"),
        F.when(F.col("pos") == 0, 1).otherwise(MIN_UNIT_CHARS).alias("least"),
    )
    return hashed.filter("chars >= least").drop("least")


def _with_thread_roots(replies: DataFrame) -> DataFrame:
    """Add each reply's thread `root` and `depth` by pointer jumping, doubling the distance covered per iteration."""
    ancestors = scratch_table(
        replies.withColumns({"root": F.col("parent"), "depth": F.lit(1).cast("long")})
    )
    while True:
        ancestor_lookup = ancestors.select(
            F.col("id").alias("root"), F.struct("root", "depth").alias("above")
        )
        ancestors = scratch_table(
            salted_join_min(ancestors, ancestor_lookup, "root", "id").select(
                "id",
                "parent",
                F.coalesce("above.root", "root").alias("root"),
                (F.col("depth") + F.coalesce("above.depth", F.lit(0))).alias("depth"),
                F.col("above").isNotNull().alias("has_moved"),
            )
        )
        if not ancestors.filter("has_moved").count():
            return ancestors
