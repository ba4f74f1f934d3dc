"""Catalogue views, listings and search over the article and user tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.columns import (
    col_or_name,
    decode_json_list,
    engagement_score,
    iso_text,
    like_term_pattern,
    like_term_rejected,
    trim_space,
)
from feedlake.operators.ranking import page_columns, rank_within, top_k_per

# Upper bound on distinct wildcard (term, category) search keys broadcast against the catalogue.
MAX_SEARCH_KEYS = 200_000

CARD_COLUMNS = ["content_id", "title", "excerpt", "author", "category", "image_url", "external_url",
                "duration", "difficulty_level", "is_featured", "view_count", "like_count"]


def content_cards(contents: DataFrame, as_of) -> DataFrame:
    """Public card of every article: decoded tags, text dates and engagement score."""
    return contents.select(
        *CARD_COLUMNS[:5], decode_json_list("tags").alias("tags"), *CARD_COLUMNS[5:],
        engagement_score("view_count", "like_count", "created_at", as_of).alias("engagement_score"),
        iso_text("created_at").alias("created_at_text"),
        iso_text("published_at").alias("published_at_text"))


def interaction_counts(interactions: DataFrame, type_: str | None = None) -> DataFrame:
    """Interactions per user (optionally of one type); partial aggregation before the shuffle."""
    i = interactions if type_ is None else interactions.filter(F.col("interaction_type") == type_)
    return i.groupBy("user_id").agg(F.count(F.lit(1)).alias("interaction_count"))


def user_profiles(users: DataFrame, interactions: DataFrame, include_sensitive: bool = False) -> DataFrame:
    """Profile view of every user; email is null unless asked for."""
    email = F.col("email") if include_sensitive else F.lit(None).cast("string")
    return (users.join(interaction_counts(interactions), "user_id", "left")
            .select("user_id", email.alias("email"), "name", decode_json_list("preferences").alias("preferences"),
                    "avatar", "is_admin", "is_active", iso_text("created_at").alias("created_at_text"),
                    iso_text("last_login").alias("last_login_text"),
                    F.coalesce("interaction_count", F.lit(0)).cast("long").alias("interaction_count")))


def read_article_pages(contents: DataFrame, commands: DataFrame) -> DataFrame:
    """The full article for every read request naming a published article."""
    reads = commands.filter((F.col("op") == "read") & F.col("content_id").isNotNull()).select(
        "seq", "user_id", "content_id")
    pub = contents.filter(F.col("is_published")).select("content_id", "title", "body", "category")
    return reads.join(pub, "content_id").select("seq", "user_id", "content_id", "title", "body", "category")


# Browse orders: descending keys, nulls first (ties by id are added by the caller).
BROWSE_ORDERS = {
    "recent": ["created_at"],
    "popular": ["view_count"],
    "engagement": ["like_count"],
    "featured": ["is_featured", "created_at"],
}


def lookup_contents(contents: DataFrame, ids: DataFrame) -> DataFrame:
    """Published articles named in ``ids`` (a ``content_id`` column), body included."""
    return contents.filter(F.col("is_published")).join(ids.select("content_id").distinct(), "content_id", "left_semi")


def _browse_filter(contents: DataFrame, category: str | None, search: str | None,
                   difficulty: str | None) -> DataFrame:
    out = contents
    if category is not None:
        out = out.filter(F.col("category") == category)
    if difficulty is not None:
        out = out.filter(F.col("difficulty_level") == difficulty)
    if search:
        pattern = like_term_pattern(F.lit(search))
        out = out.filter(F.like(F.col("title"), pattern) | F.like(F.col("excerpt"), pattern))
    return out


def browse_contents(contents: DataFrame, per_page: int = 20, category: str | None = None,
                    search: str | None = None, difficulty: str | None = None) -> DataFrame:
    """The published catalogue in each browse order, fully ranked and paged.

    Optional filters are ANDed: exact category, exact difficulty, and a
    search term found in the title or excerpt.
    """
    contents = _browse_filter(contents, category, search, difficulty)
    pub = contents.filter(F.col("is_published")).select(
        "content_id", "created_at", "view_count", "like_count", "is_featured")
    total = pub.count()
    out = None
    for name, order in BROWSE_ORDERS.items():
        spec = [F.col(c).desc_nulls_first() for c in order] + [F.col("content_id").asc()]
        part = rank_within(pub, [], spec).select(
            F.lit(name).alias("sort_by"), "rank", "content_id")
        out = part if out is None else out.unionByName(part)
    return out.select("sort_by", "rank", "content_id", page_columns("rank", per_page).alias("page"),
                      F.lit(total).cast("long").alias("total"),
                      F.lit(-(-total // per_page)).cast("long").alias("pages"))


# Admin status filters as SQL predicates.
ADMIN_FILTERS = {
    "all": "true",
    "published": "coalesce(is_published, false)",
    "draft": "not coalesce(is_published, false)",
    "featured": "coalesce(is_featured, false)",
}


def admin_contents(contents: DataFrame, category: str | None = None, search: str | None = None) -> DataFrame:
    """Admin article list per status filter, newest first; optional exact category and a search
    term found in the title or author."""
    if category is not None:
        contents = contents.filter(F.col("category") == category)
    if search:
        pattern = like_term_pattern(F.lit(search))
        contents = contents.filter(F.like(F.col("title"), pattern) | F.like(F.col("author"), pattern))
    base = contents.select("content_id", "created_at", "is_published", "is_featured")
    out = None
    for name, cond in ADMIN_FILTERS.items():
        part = rank_within(base.filter(F.expr(cond)), [], [F.col("created_at").desc_nulls_first(),
                                                   F.col("content_id").asc()]).select(
            F.lit(name).alias("status"), "rank", "content_id")
        out = part if out is None else out.unionByName(part)
    return out


def contents_by_category(contents: DataFrame) -> DataFrame:
    """Every category's published articles, newest first."""
    pub = contents.filter(F.col("is_published")).select("content_id", "category", "created_at")
    return rank_within(pub, ["category"], [F.col("created_at").desc_nulls_first(), F.col("content_id").asc()]).select(
        "category", "rank", "content_id")


def filter_by_tags(contents: DataFrame, tags: list[str]) -> DataFrame:
    """Articles carrying any of the selected tags; an empty selection keeps all."""
    tags_col = decode_json_list("tags")
    if not tags:
        return contents.select("content_id", F.lit(0).alias("matched"))
    selected = F.array(*[F.lit(t) for t in dict.fromkeys(tags)])
    matched = F.size(F.array_intersect(tags_col, selected))
    return contents.select("content_id", matched.cast("int").alias("matched")).filter(F.col("matched") > 0)


def search_keys(searches: DataFrame) -> DataFrame:
    """Searches with their trimmed term and whether it can be answered."""
    term = trim_space("query")
    return searches.select(
        "search_id", "user_id", "ts", "category", "query", term.alias("term"),
        ((term != "") & ~like_term_rejected(term)).alias("accepted"))


def trigrams(c) -> F.Column:
    """Distinct 3-character substrings of a string (empty for shorter or null text)."""
    col = col_or_name(c)
    grams = F.transform(F.sequence(F.lit(1), F.greatest(F.length(col) - 2, F.lit(1))),
                        lambda i: F.substring(col, i, 3))
    return F.when(F.length(col) >= 3, F.array_distinct(grams)).otherwise(F.array().cast("array<string>"))


def match_condition(fields: list[str], literal: bool = False) -> F.Column:
    """The term occurs in one of the fields (and the category filter holds).

    A literal term (no wildcard or escape) needs no pattern: substring search.
    """
    cond = None
    for f in fields:
        c = F.contains(F.col(f), F.col("k_term")) if literal else F.like(F.col(f), F.col("k_pattern"))
        c = F.coalesce(c, F.lit(False))
        cond = c if cond is None else (cond | c)
    return cond & (F.col("k_category").isNull() | (F.col("k_category") == F.col("category")))


def _term_matches(keys: DataFrame, contents: DataFrame, fields: list[str]) -> DataFrame:
    """(term, category) keys x published articles whose fields contain the term.

    Literal terms of three or more characters are answered through a trigram
    index: each term joins only the postings of its rarest trigram, and the
    candidates are then checked with the exact LIKE predicate.  Terms with
    wildcards, escapes or fewer than three characters have no usable
    trigram and are matched against the article scan instead; their list is
    broadcast up to ``MAX_SEARCH_KEYS`` keys and dealt out to tasks beyond.
    """
    pub = contents.filter(F.col("is_published")).select("content_id", "category", "created_at", *fields)
    k = keys.select(F.col("term").alias("k_term"), F.col("category").alias("k_category"),
                    like_term_pattern("term").alias("k_pattern"),
                    ((F.length("term") >= 3) & ~F.col("term").rlike(r"[%_\\]")).alias("_lit"))
    literal = k.filter("_lit").withColumn("_grams", trigrams("k_term"))
    other = k.filter(~F.col("_lit"))

    postings = (pub.select("content_id", F.explode(F.array_distinct(F.flatten(F.array(
        *[trigrams(F.coalesce(F.col(f), F.lit(""))) for f in fields])))).alias("gram")))
    needed = literal.select(F.explode("_grams").alias("gram")).distinct()
    df = (postings.join(needed, "gram", "left_semi").groupBy("gram").agg(F.count(F.lit(1)).alias("_df")))
    # A term whose trigram never occurs in the catalogue matches nothing.
    rarest = (literal.select("k_term", "k_category", "k_pattern", F.explode("_grams").alias("gram"))
              .join(df, "gram")
              .withColumn("_r", F.row_number().over(
                  Window.partitionBy("k_term", "k_category").orderBy(F.col("_df").asc(), F.col("gram").asc())))
              .filter(F.col("_r") == 1).drop("_r", "_df"))
    candidates = rarest.join(postings, "gram").drop("gram").join(pub, "content_id")
    via_index = candidates.filter(match_condition(fields, literal=True))

    patterns = other.drop("_lit")
    if patterns.limit(MAX_SEARCH_KEYS + 1).count() <= MAX_SEARCH_KEYS:
        patterns = F.broadcast(patterns)
    via_scan = pub.join(patterns, match_condition(fields))
    cols = ["k_term", "k_category", "content_id", "created_at"]
    return via_index.select(*cols).unionByName(via_scan.select(*cols))


def search_contents(contents: DataFrame, searches: DataFrame,
                    fields: tuple[str, ...] = ("title", "excerpt", "author")) -> DataFrame:
    """Every search: accepted or not, and how many published articles match."""
    s = search_keys(searches)
    keys = s.filter("accepted").select("term", "category").distinct()
    hits = _term_matches(keys, contents, list(fields)).groupBy("k_term", "k_category").agg(
        F.count(F.lit(1)).alias("hits"))
    joined = s.join(hits, (s["term"] == hits["k_term"]) & s["category"].eqNullSafe(hits["k_category"]), "left")
    return joined.select("search_id", "accepted", F.when(
        F.col("accepted"), F.coalesce("hits", F.lit(0))).cast("long").alias("total_hits"))


def search_results_page(contents: DataFrame, searches: DataFrame, per_page: int = 20,
                        fields: tuple[str, ...] = ("title", "excerpt", "author")) -> DataFrame:
    """First result page of every accepted search: the newest matching published articles."""
    s = search_keys(searches).filter("accepted")
    keys = s.select("term", "category").distinct()
    page = top_k_per(_term_matches(keys, contents, list(fields)), ["k_term", "k_category"],
                     [F.col("created_at").desc_nulls_first(), F.col("content_id").asc()], per_page)
    joined = s.join(page, (s["term"] == page["k_term"]) & s["category"].eqNullSafe(page["k_category"]))
    return joined.select("search_id", F.col("rank").cast("int"), "content_id")


def search_users(users: DataFrame, interactions: DataFrame, term: str) -> DataFrame:
    """Users whose email or name contains ``term``, each with their interaction count."""
    pattern = like_term_pattern(F.lit(term))
    hits = users.filter(F.like(F.col("email"), pattern) | F.like(F.col("name"), pattern)).select("user_id", "email", "name")
    return hits.join(interaction_counts(interactions), "user_id", "left").select(
        "user_id", "email", "name", F.coalesce("interaction_count", F.lit(0)).cast("long").alias("interaction_count"))


def lookup_interactions(interactions: DataFrame, commands: DataFrame) -> DataFrame:
    """The current interaction record named by each upsert or toggle request (exact key match)."""
    req = commands.filter(F.col("op").isin("upsert", "toggle")).select(
        "seq", "user_id", "content_id", "interaction_type")
    return req.join(interactions, ["user_id", "content_id", "interaction_type"]).select(
        "seq", "interaction_id", "rating", "duration", "created_at")


def answer_page_requests(contents: DataFrame, requests: DataFrame, default_size: int = 20, max_size: int = 100) -> DataFrame:
    """The catalogue page that each request asks for, newest articles first, with the page counters.

    ``requests`` holds (request_id, category, page, per_page).  Without a category
    the page is one of the whole published catalogue.  A missing or lower page
    reads as 1, a missing or lower size as ``default_size``, and sizes end at
    ``max_size``.  A page past the end gives one row without an article.

    Each distinct page is put together once, however many requests ask for it.
    """
    listing = ["whole", "listed"]
    whole = F.coalesce(F.col("category") == "", F.lit(True))
    asked = requests.select(
        "request_id", whole.alias("whole"), F.when(whole, "").otherwise(F.col("category")).alias("listed"),
        F.greatest(F.lit(1), F.coalesce("page", F.lit(1))).cast("int").alias("page"),
        F.when(F.col("per_page") >= 1, F.least("per_page", F.lit(max_size))).otherwise(default_size).cast("int").alias("per_page"))
    lists = F.array(F.struct(F.lit(True).alias("whole"), F.lit("").alias("listed")),
                    F.struct(F.lit(False).alias("whole"), F.col("category").alias("listed")))
    ranked = rank_within(
        contents.filter(F.col("is_published")).select("content_id", "created_at", F.explode(lists).alias("_l"))
        .select("_l.*", "content_id", "created_at"),
        listing, [F.col("created_at").desc_nulls_first(), F.col("content_id").asc()])
    totals = ranked.groupBy(*listing).agg(F.count(F.lit(1)).alias("total"))
    page = [*listing, "page", "per_page"]
    before = (F.col("page").cast("long") - 1) * F.col("per_page")
    wanted = (asked.select(*page).distinct().join(totals, listing)
              .filter(before < F.col("total"))
              .select(*page, F.posexplode(F.sequence(before + 1, F.least(before + F.col("per_page"), F.col("total"))))
                      .alias("position", "rank")))
    pages = (wanted.join(ranked.select(*listing, "rank", "content_id"), [*listing, "rank"])
             .groupBy(*page).agg(F.sort_array(F.collect_list(F.struct((F.col("position") + 1).alias("position"), "content_id")))
                                 .alias("_items")))
    total = F.coalesce("total", F.lit(0)).cast("long")
    n_pages = F.ceil(total / F.col("per_page")).cast("long")
    return (asked.join(totals, listing, "left").join(pages, page, "left")
            .select("request_id", "page", "per_page", total.alias("total"), n_pages.alias("pages"),
                    (F.col("page") < n_pages).alias("has_next"), (F.col("page") > 1).alias("has_prev"),
                    F.explode_outer("_items").alias("_item"))
            .select("request_id", "page", "per_page", "total", "pages", "has_next", "has_prev",
                    F.col("_item.position").alias("position"), F.col("_item.content_id").alias("content_id")))
