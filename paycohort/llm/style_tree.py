"""Main-text extraction with site style trees (Yi, Liu and Li, 2003).

The DOMs of a host's pages are merged by counting, per node, the pages that contain each layout and
text fragment. Importance is derived from the entropy of these counts, so content repeated on every page
scores zero. The merge is a plain aggregation, so a host's pages are never collected in one partition.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import compress, groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paycohort.llm.batches import iter_texts
from paycohort.llm.dom import LayoutElement, ParsedPage, TextRun, stable_hash
from paycohort.operators.frames import union_by_name
from paycohort.operators.skew import prepare_lookup, salted_join_min
from paycohort.runtime import materialise

# Weight of content, as opposed to layout, in an element's composite importance.
ATTENUATION = 0.9
# Blocks of up to this many words are compared by bigrams, since templates fill in names and dates.
SHORT_BLOCK_WORDS = 16
# A block on this many pages is boilerplate regardless of host size, if it alternates with other such blocks.
TEMPLATE_PAGES = 16
# Roughly one sentence. Text that varies between near-duplicate pages, such as a timestamp, is shorter.
MIN_INFORMATIVE_CHARS = 50
# Minimum size of an article body: longer than a title plus a byline.
MIN_BODY_CHARS, MIN_BODY_WORDS = 200, 40

_HOST_PATTERN = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#@]*+@)?+([^/?#:]*+)"
)
_LAYOUT, _BLOCK, _PAIR = range(3)
_FEATURES_SCHEMA = (
    "node long, feature long, kind long, words long, is_candidate boolean, pages long"
)


class NodeStats(NamedTuple):
    """Per-host statistics for a node, or for a text fragment (`n_pages` only). Defaults describe a single occurrence.

    `rare_share` and `rare_words` (a per-page mean) measure the node's blocks on fewer than `TEMPLATE_PAGES` pages.
    """

    n_pages: int = 1
    presentation: float = 1.0
    content: float = 1.0
    rare_share: float = 1.0
    rare_words: float = 0.0


_SINGLETON_STATS = NodeStats()
# Keyed by the hash of a node, or of a repeated text fragment at a node.
Importance = Mapping[int, NodeStats]


def build_site_style_trees(pages: DataFrame, min_pages: int = 3) -> DataFrame:
    """Compute importance scores (0 to 1) for each `node` on at least `min_pages` of a host's pages (`url`, `html`).

    `presentation` is the entropy of the node's child layouts, and `content` is one minus the mean entropy
    of its text fragments' distribution across pages. Both use the node's page count as the log base.
    Every input row counts as a page, including duplicates.
    """
    return _compute_node_stats(
        _aggregate_features(_select_host_and_html(pages)), min_pages
    ).select("node", "n_pages", "presentation", "content")


def extract_main_text(
    pages: DataFrame,
    *,
    threshold: float = 0.35,
    min_pages: int = 3,
    broadcast_nodes: int = 500_000,
) -> DataFrame:
    """Add or overwrite a `text` column with the main text extracted from each page's full `html`.

    Blocks with importance below `threshold` are dropped. Each block is scored by how many pages repeat it,
    and its node's average can only raise that score. Markup acts as a prior on importance for cases that
    entropy misses: ads and comments vary between pages, and small hosts have no detectable template.
    HTML entities are decoded, whitespace within a block is collapsed, and blocks are separated by a blank line.
    The trees are broadcast if they total at most `broadcast_nodes` nodes and repeated fragments, and joined otherwise.

    Null and empty pages produce empty text. Pages without a `url` are grouped as one host. Rows with the same
    host and `html` count as one page, but each row gets the text. If a host consists almost entirely of
    near-duplicates of a page, that page is extracted using markup alone. Other columns pass through,
    including nulls. Empty input returns an empty DataFrame.
    """
    feature_totals = materialise(_aggregate_features(_deduplicate_pages(pages)))
    repeated_fragments = feature_totals.filter(F.isnotnull("piece")).select(
        F.col("piece").alias("node"), F.col("pages").alias("n_pages")
    )
    trees = materialise(
        union_by_name(
            [_compute_node_stats(feature_totals, min_pages), repeated_fragments]
        )
    )
    if trees.count() <= broadcast_nodes:
        nodes, *stat_columns = (
            trees.select("node", *NodeStats._fields).toArrow().to_pydict().values()
        )
        broadcast_stats = pages.sparkSession.sparkContext.broadcast(
            dict(zip(nodes, map(NodeStats, *stat_columns)))
        )

        def extract_with_broadcast(hosts: pa.Array, htmls: pa.Array) -> pa.Array:
            return pa.array(
                [
                    get_main_text(page, broadcast_stats.value, threshold)
                    for page in _parse_pages(hosts, htmls)
                ],
                pa.string(),
            )

        return pages.withColumn(
            "text",
            F.arrow_udf(extract_with_broadcast, "string")(_extract_host(), "html"),
        )

    def extract_with_join(
        hosts: pa.Array, htmls: pa.Array, page_stats: pa.Array
    ) -> pa.Array:
        importances = (
            {
                entry["node"]: NodeStats(**entry["importance"])
                for entry in entries.as_py() or ()
            }
            for entries in page_stats
        )
        return pa.array(
            [
                get_main_text(*args, threshold)
                for args in zip(_parse_pages(hosts, htmls), importances)
            ],
            pa.string(),
        )

    page_key = _page_key()
    lookup_keys = (
        _select_host_and_html(pages, page_key)
        .mapInArrow(_list_lookup_keys, "page long, node long")
        .distinct()
    )
    node_stats = trees.select("node", F.struct(*NodeStats._fields).alias("importance"))
    matched_stats = salted_join_min(
        materialise(lookup_keys), node_stats, "node", "page"
    ).filter(F.col("importance").isNotNull())
    stats_by_page = matched_stats.groupBy("page").agg(
        F.collect_list(F.struct("node", "importance")).alias("known")
    )
    joined = pages.select(page_key, _extract_host(), F.struct("*").alias("row")).join(
        stats_by_page, "page", "left"
    )
    text = F.arrow_udf(extract_with_join, "string")("host", "row.html", "known")
    return joined.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def get_main_text(page: ParsedPage, importance: Importance, threshold: float) -> str:
    """Return the page's text with low-importance blocks removed."""
    chars, non_link_chars = _count_chars(page)
    priors = _compute_priors(page, chars, non_link_chars)
    weighted_chars = {
        element: chars[element] * prior for element, prior in priors.items()
    }
    scored_runs = _restore_duplicated_body(
        list(_score_runs(page, priors, importance)),
        weighted_chars,
        priors,
        importance,
        threshold,
    )
    element_scores = Counter()
    informative_chars = Counter()
    for run, score in scored_runs:
        n_chars = len(run.text.strip())
        element_scores[run.branch] += n_chars * score / max(chars[run.branch], 1)
        informative_chars[run.branch] += (
            n_chars * priors[run.branch] if score >= threshold else 0
        )
    if importance and _is_article_duplicated(
        weighted_chars, element_scores, informative_chars.total(), threshold
    ):
        return get_main_text(page, {}, threshold)

    subtree_chars = _sum_subtrees(page, {element: chars[element] for element in priors})
    subtree_scores = _sum_subtrees(
        page, {element: chars[element] * element_scores[element] for element in priors}
    )
    subtree_informative_chars = _sum_subtrees(page, informative_chars)
    selected_elements = {None}
    for element in priors:
        presentation = importance.get(element.node, _SINGLETON_STATS).presentation
        composite_score = (
            1 - ATTENUATION
        ) * presentation + ATTENUATION * subtree_scores[element] / max(
            subtree_chars[element], 1
        )
        # A container with lots of boilerplate and a short article has a low mean score, but must still be traversed.
        has_content = (
            subtree_informative_chars[element] >= MIN_INFORMATIVE_CHARS
            or subtree_scores[element] >= subtree_scores[page.branches[0]] / 4
        )
        if element.parent in selected_elements and (
            composite_score >= threshold or has_content
        ):
            selected_elements.add(element)
    runs = [
        run
        for run, score in scored_runs
        if run.branch in selected_elements and score >= threshold
    ]
    return "\n\n".join(" ".join(words) for _, words in _iter_blocks(runs))


def _score_runs(
    page: ParsedPage, priors: Mapping[LayoutElement, float], importance: Importance
) -> Iterator[tuple[TextRun, float]]:
    """Yield each text run outside boilerplate elements with its score: block importance times the element's prior."""
    for (_, element), group in groupby(page.runs, attrgetter("block", "branch")):
        if element in priors:
            runs, score = list(group), priors[element]
            if score and (words := "".join([run.text for run in runs]).split()):
                score *= _block_importance(element.node, words, importance)
            yield from ((run, score) for run in runs)


def _block_importance(node: int, words: list[str], importance: Importance) -> float:
    """Return one minus the block's entropy. A common heading or phrase within varied text gets its node's importance."""
    if (stats := importance.get(node)) is None:
        return 1.0
    block_page_count, *bigram_page_counts = (
        importance.get(fragment_hash, _SINGLETON_STATS).n_pages
        for fragment_hash in _hash_block(node, words)
    )
    if block_page_count >= TEMPLATE_PAGES:
        return min(stats.content, stats.rare_share)
    page_counts = bigram_page_counts or [block_page_count]
    return max(
        stats.content,
        1
        - sum(map(math.log, page_counts)) / len(page_counts) / math.log(stats.n_pages),
    )


def _restore_duplicated_body(
    scored_runs: list[tuple[TextRun, float]],
    weighted_chars: Mapping[LayoutElement, float],
    priors: Mapping[LayoutElement, float],
    importance: Importance,
    threshold: float,
) -> list[tuple[TextRun, float]]:
    """Reset the largest element's scores to its prior if it is a near-duplicate but other pages have distinct bodies."""
    body = max(weighted_chars, key=weighted_chars.get)
    informative_chars = sum(
        len(run.text.strip())
        for run, score in scored_runs
        if run.branch is body and score >= threshold
    )
    if importance.get(
        body.node, _SINGLETON_STATS
    ).rare_words < MIN_BODY_WORDS or informative_chars >= min(
        MIN_BODY_CHARS, weighted_chars[body] / 10
    ):
        return scored_runs
    return [
        (run, priors[body] if run.branch is body else score)
        for run, score in scored_runs
    ]


def _is_article_duplicated(
    weighted_chars: Mapping[LayoutElement, float],
    element_scores: Counter[LayoutElement],
    informative_chars: float,
    threshold: float,
) -> bool:
    """Detect a duplicated article: almost no text varies, or the largest element has article markup but a low score."""
    largest = max(weighted_chars, key=weighted_chars.get)
    lacks_body = informative_chars < min(MIN_BODY_CHARS, weighted_chars[largest] / 10)
    has_article_markup = largest.landmark == "article" and (
        largest.parent.landmark != "article" or lacks_body
    )
    is_near_duplicate = informative_chars < min(
        MIN_INFORMATIVE_CHARS, sum(weighted_chars.values()) / 10
    )
    return is_near_duplicate or (
        (largest.has_title or has_article_markup)
        and element_scores[largest] < threshold
    )


def _count_chars(
    page: ParsedPage,
) -> tuple[Counter[LayoutElement], Counter[LayoutElement]]:
    """Count the total and non-link characters in each element's direct text."""
    chars, non_link_chars = Counter(), Counter()
    for run in page.runs:
        n_chars = len(run.text.strip())
        chars[run.branch] += n_chars
        non_link_chars[run.branch] += 0 if run.is_link else n_chars
    return chars, non_link_chars


def _compute_priors(
    page: ParsedPage,
    chars: Counter[LayoutElement],
    non_link_chars: Counter[LayoutElement],
) -> dict[LayoutElement, float]:
    """Compute a markup-based prior for each element's direct text, parents first. Boilerplate (prior 0) is omitted."""
    subtree_titles = _sum_subtrees(
        page, {element: element.has_title for element in page.branches}
    )
    subtree_chars = _sum_subtrees(page, non_link_chars)
    priors = {}
    secondary_articles = _find_secondary_articles(page, non_link_chars, subtree_titles)
    for element in page.branches:
        wraps_article = (
            subtree_titles[element]
            and subtree_chars[element] > subtree_chars[page.branches[0]] / 2
        )
        is_captioned = element.caption_chars and chars[element] <= element.caption_chars
        is_excluded = (
            element.is_furniture
            or element in secondary_articles
            or ((element.is_suspect or is_captioned) and not wraps_article)
        )
        if not is_excluded and (element.parent is None or element.parent in priors):
            priors[element] = (
                non_link_chars[element] / chars[element]
                if chars[element] and element.landmark != "article"
                else 1.0
            )

    for landmarks in (("article",), ("article", "main")):
        landmark_elements = {
            element for element in priors if element.landmark in landmarks
        }
        text_share = sum(
            non_link_chars[element] for element in landmark_elements
        ) / max(sum(non_link_chars[element] for element in priors), 1)
        if text_share >= 0.5 or (
            text_share and any(element.has_title for element in landmark_elements)
        ):
            return {
                element: prior if element in landmark_elements else 0.0
                for element, prior in priors.items()
            }
    return priors


def _find_secondary_articles(
    page: ParsedPage,
    non_link_chars: Counter[LayoutElement],
    subtree_titles: Mapping[LayoutElement, float],
) -> set[LayoutElement]:
    """Return the untitled articles (comments and teasers), provided the titled article has its own body."""
    enclosing_article = {None: None}
    article_chars = Counter()
    for element in page.branches:
        is_boilerplate = element.is_furniture or element.is_suspect
        enclosing_article[element] = (
            element
            if element.is_article
            else None if is_boilerplate else enclosing_article[element.parent]
        )
        article_chars[enclosing_article[element]] += non_link_chars[element]
    del article_chars[None]
    has_body = any(
        subtree_titles[article] and n_chars >= MIN_BODY_CHARS
        for article, n_chars in article_chars.items()
    )
    return {
        article for article in article_chars if has_body and not subtree_titles[article]
    }


def _sum_subtrees(
    page: ParsedPage, values: Mapping[LayoutElement, float]
) -> dict[LayoutElement, float]:
    """Sum `values` over each element and all of its descendants."""
    totals = defaultdict(float, values)
    for element in reversed(page.branches):
        totals[element.parent] += totals[element]
    return totals


def _iter_blocks(
    runs: Iterable[TextRun], key=attrgetter("block")
) -> Iterator[tuple[object, list[str]]]:
    for group_key, group in groupby(runs, key):
        if words := "".join([run.text for run in group]).split():
            yield group_key, words


def _extract_host() -> Column:
    return F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)).alias("host")


def _select_host_and_html(pages: DataFrame, *extra_columns: Column) -> DataFrame:
    return pages.select(_extract_host(), "html", *extra_columns)


def _page_key() -> Column:
    return F.xxhash64(_extract_host(), "html").alias("page")


def _deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate by `host` and `html`. Only duplicated pages are shuffled, as long as their keys can be broadcast."""
    keyed = _select_host_and_html(pages, _page_key())
    duplicate_keys = prepare_lookup(
        keyed.groupBy("page").count().filter("count > 1").select("page")
    )
    deduplicated = keyed.join(duplicate_keys, "page", "left_semi").distinct()
    return (
        keyed.join(duplicate_keys, "page", "left_anti")
        .unionByName(deduplicated)
        .select("host", "html")
    )


def _aggregate_features(host_pages: DataFrame) -> DataFrame:
    """Aggregate features per `node`: one row for each repeated `piece` not excluded by markup, and one for the rest."""
    features = (
        host_pages.mapInArrow(_count_features, _FEATURES_SCHEMA)
        .groupBy("node", "feature", "kind", "words")
        .agg(F.sum("pages").alias("pages"), F.max("is_candidate").alias("is_candidate"))
    )
    n_pages = F.col("pages")
    kind = F.col("kind")
    n_words = F.col("words")
    layout_pages = F.when(kind == _LAYOUT, n_pages)
    block_words = F.when(kind == _BLOCK, n_words * n_pages)
    compared_words = F.when(
        (kind == _PAIR) | (n_words > SHORT_BLOCK_WORDS), n_words * n_pages
    )
    repeated_fragment = F.when(F.col("is_candidate") & (n_pages > 1), F.col("feature"))
    return features.groupBy("node", repeated_fragment.alias("piece")).agg(
        F.max("pages").alias("pages"),
        F.sum(layout_pages).alias("layouts"),
        F.sum(layout_pages * F.log(n_pages)).alias("layout_spread"),
        F.sum(compared_words).alias("compared"),
        F.sum(compared_words * F.log(n_pages)).alias("spread"),
        F.sum(block_words).alias("words"),
        F.zeroifnull(F.sum(F.when(n_pages < TEMPLATE_PAGES, block_words))).alias(
            "rare"
        ),
    )


def _compute_node_stats(feature_totals: DataFrame, min_pages: int) -> DataFrame:
    """Compute the `NodeStats` fields for each `node` that appears on at least `min_pages` pages."""
    sum_columns = ("layouts", "layout_spread", "compared", "spread", "words", "rare")
    node_totals = feature_totals.groupBy("node").agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )
    n_pages = F.col("layouts")
    return node_totals.filter(n_pages >= max(min_pages, 2)).select(
        "node",
        n_pages.alias("n_pages"),
        (1 - F.col("layout_spread") / n_pages / F.log(n_pages)).alias("presentation"),
        (1 - F.zeroifnull(F.try_divide("spread", "compared")) / F.log(n_pages)).alias(
            "content"
        ),
        F.coalesce(F.try_divide("rare", "words"), F.lit(1.0)).alias("rare_share"),
        (F.col("rare") / n_pages).alias("rare_words"),
    )


def _parse_pages(hosts: pa.Array, htmls: pa.Array) -> Iterator[ParsedPage]:
    return map(ParsedPage, iter_texts(hosts), iter_texts(htmls))


def _hash_block(node: int, words: list[str]) -> list[int]:
    """Return the hash of a block at a node, followed by its bigram hashes if the block is short."""
    bigrams = pairwise(["", *words]) if len(words) <= SHORT_BLOCK_WORDS else ()
    prefix = str(node)
    return [
        stable_hash(f"{prefix}={' '.join(words)}"),
        *[stable_hash(f"{prefix} {first} {second}") for first, second in bigrams],
    ]


def _extract_features(page: ParsedPage) -> dict[tuple[int, int, int, int], bool]:
    """Map each layout, block and bigram, as (node, hash, kind, word count), to whether it is a main-text candidate."""
    priors = _compute_priors(page, *_count_chars(page))
    layout_features = (
        (element.node, stable_hash(str(list(element.style.items()))), _LAYOUT, 0)
        for element in page.branches
    )
    features = dict.fromkeys(layout_features, False)
    for (_, element), words in _iter_blocks(page.runs, attrgetter("block", "branch")):
        node, is_candidate = element.node, bool(priors.get(element))
        block_hash, *bigram_hashes = _hash_block(node, words)
        for feature in [
            (node, block_hash, _BLOCK, len(words)),
            *[(node, bigram_hash, _PAIR, 1) for bigram_hash in bigram_hashes],
        ]:
            features[feature] = is_candidate or features.get(feature, False)
    return features


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    column_names = [column.split()[0] for column in _FEATURES_SCHEMA.split(",")]
    for batch in batches:
        for start in range(0, len(batch), 1000):
            counts, candidates = Counter(), set()
            for page in _parse_pages(*batch.slice(start, 1000).columns):
                features = _extract_features(page)
                counts.update(features.keys())
                candidates.update(compress(features, features.values()))
            candidate_flags = [feature in candidates for feature in counts]
            yield pa.record_batch(
                [*map(list, zip(*counts)), candidate_flags, list(counts.values())],
                column_names,
            )


def _list_lookup_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the node and text fragment hashes that `get_main_text` looks up for each page."""
    for batch in batches:
        for start in range(0, len(batch), 1000):
            hosts, htmls, page_keys = batch.slice(start, 1000).columns
            lookup_keys = {
                (page_key, feature if is_candidate else node)
                for page_key, page in zip(
                    page_keys.to_pylist(), _parse_pages(hosts, htmls)
                )
                for (node, feature, _, _), is_candidate in _extract_features(
                    page
                ).items()
            }
            yield pa.record_batch(list(map(list, zip(*lookup_keys))), ["page", "node"])
