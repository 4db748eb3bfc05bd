"""Ready-to-run queries over the tables under one input root.

Every function here takes ``(spark, root)``, reads the tables it needs from
``root`` (one Parquet dataset per table) and returns a lazy DataFrame; nothing
runs until the caller writes or collects the result.  The operators they
compose live in :mod:`linkgraph.operators` and :mod:`linkgraph.plans` and take
DataFrames, so they also work on tables from any other source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkgraph.operators import (
    approx,
    article_links,
    history,
    link_reports,
    mentions,
    publishing,
    quality,
    redirects,
    revisions,
    stages,
    text,
    updates,
    validation,
)
from linkgraph.operators import pairs as pair_ops
from linkgraph.operators import resolve
from linkgraph.plans import graph_metrics, learned, link_changes, page_pairs, weekly_refresh
from linkgraph.session import scratch_path, stored
from linkgraph.sources import dumps
from linkgraph.sources import tables as src
from linkgraph.sources.sinks import write_parquet


def _tables(spark: SparkSession, root: str) -> src.LinkTables:
    return src.read_link_tables(spark, root)


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return src.read_table(spark, root, name)


# --- the page-pair job and its relations ------------------------------------

def mutual_page_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pages that link to each other, directly or through one redirect."""
    return page_pairs.mutual_page_pairs(_tables(spark, root))


def page_pairs_as_written(spark: SparkSession, root: str) -> DataFrame:
    """The legacy pair output: ordered redirect pairs, NULLs kept."""
    return page_pairs.page_pairs_as_written(_tables(spark, root))


def page_pairs_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the relations R, L, E, F and P."""
    return page_pairs.stage_counts(_tables(spark, root))


def stage_previews(spark: SparkSession, root: str) -> DataFrame:
    """First twenty page edges in id order."""
    return page_pairs.edge_preview(_tables(spark, root), 20)


def scan_link_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rows and columns per link table, after checking required columns."""
    return src.scan_link_tables(spark, root)


def redirect_map(spark: SparkSession, root: str) -> DataFrame:
    """Redirect page id to the page its destination names, one hop."""
    return resolve.redirect_map(_read(spark, root, "page"), _read(spark, root, "redirect"))


def link_target_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every (link target, page) title match, as a bag."""
    return resolve.link_target_pages(_read(spark, root, "linktarget"), _read(spark, root, "page"))


def page_edges(spark: SparkSession, root: str) -> DataFrame:
    """Distinct directed page-to-page edges."""
    return resolve.page_edges(
        _read(spark, root, "pagelinks"), _read(spark, root, "linktarget"), _read(spark, root, "page")
    )


def resolve_edge_targets(spark: SparkSession, root: str) -> DataFrame:
    """Page edges with redirect targets moved one hop to their destination."""
    return resolve.resolved_edges(_tables(spark, root))


def redirect_source_links(spark: SparkSession, root: str) -> DataFrame:
    """Redirect pairs left-joined against link sources (the legacy relation ``F``)."""
    return resolve.redirect_source_links(_tables(spark, root))


def canonical_pair_rows(spark: SparkSession, root: str) -> DataFrame:
    """Two-branch pair ordering applied to every redirect-source row."""
    return pair_ops.canonical_pair_rows(resolve.redirect_source_links(_tables(spark, root)))


def reverse_edge_match(spark: SparkSession, root: str) -> DataFrame:
    """Every page edge with its reverse edge, or NULLs."""
    return pair_ops.reverse_edge_match(page_edges(spark, root))


def undirected_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of pages linked in either direction."""
    return pair_ops.undirected_pairs(page_edges(spark, root))


def mutual_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of pages linking to each other directly (no redirects)."""
    return pair_ops.mutual_pairs(page_edges(spark, root))


def distinct_pagelinks(spark: SparkSession, root: str) -> DataFrame:
    """The raw link table without whole-row repeats."""
    return (
        _read(spark, root, "pagelinks")
        .select("pl_from", "pl_from_namespace", "pl_target_id")
        .distinct()
    )


# --- link-graph reports -------------------------------------------------------


def page_link_degrees(spark: SparkSession, root: str) -> DataFrame:
    """In- and out-degree of every page in the resolved link graph."""
    return link_reports.page_link_degrees(_tables(spark, root))


def most_linked_pages(spark: SparkSession, root: str) -> DataFrame:
    """The hundred pages with most distinct linking pages, ties included."""
    return link_reports.most_linked_pages(_tables(spark, root), 100)


def orphaned_pages(spark: SparkSession, root: str) -> DataFrame:
    """Content pages no other page links to."""
    return link_reports.orphaned_pages(_tables(spark, root))


def dead_end_pages(spark: SparkSession, root: str) -> DataFrame:
    """Content pages linking to no other existing page."""
    return link_reports.dead_end_pages(_tables(spark, root))


def page_reciprocity(spark: SparkSession, root: str) -> DataFrame:
    """Per linking page, how many of its links are returned."""
    return link_reports.page_reciprocity(_tables(spark, root))


def reciprocity_by_namespace(spark: SparkSession, root: str) -> DataFrame:
    """Share of returned links per namespace of the linking page."""
    return link_reports.reciprocity_by_namespace(_tables(spark, root))


def namespace_link_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Page-to-page links counted per pair of namespaces."""
    return link_reports.namespace_link_matrix(_tables(spark, root))


def mutual_degree_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Number of pages with exactly k mutual partners."""
    return link_reports.mutual_degree_histogram(mutual_page_pairs(spark, root))


def mutual_pairs_by_namespace(spark: SparkSession, root: str) -> DataFrame:
    """Mutual pairs per pair of namespaces."""
    return link_reports.mutual_pairs_by_namespace(mutual_page_pairs(spark, root), _read(spark, root, "page"))


def self_linking_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages linking to themselves, directly or through a redirect."""
    return link_reports.self_linking_pages(_tables(spark, root))


def mutual_pairs_with_titles(spark: SparkSession, root: str) -> DataFrame:
    """Mutual pairs with readable titles."""
    return link_reports.mutual_pairs_with_titles(
        mutual_page_pairs(spark, root), _read(spark, root, "page"), _read(spark, root, "namespaces")
    )


def broken_redirects(spark: SparkSession, root: str) -> DataFrame:
    """Redirects whose destination names no page."""
    return redirects.broken_redirects(_read(spark, root, "page"), _read(spark, root, "redirect"))


def double_redirects(spark: SparkSession, root: str) -> DataFrame:
    """Redirects whose destination is itself a redirect."""
    return redirects.double_redirects(_read(spark, root, "page"), _read(spark, root, "redirect"))


def page_alias_counts(spark: SparkSession, root: str) -> DataFrame:
    """Redirects pointing at each page, with a sample alias."""
    return redirects.page_alias_counts(_read(spark, root, "page"), _read(spark, root, "redirect"))


def redirect_flag_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Pages whose redirect flag disagrees with the redirect table."""
    return redirects.redirect_flag_mismatch(_read(spark, root, "page"), _read(spark, root, "redirect"))


def links_via_redirects(spark: SparkSession, root: str) -> DataFrame:
    """Per redirect page, how many pages link to it instead of its destination."""
    return redirects.links_via_redirects(_tables(spark, root))


def duplicate_page_titles(spark: SparkSession, root: str) -> DataFrame:
    """Titles claimed by more than one page id."""
    return quality.duplicate_page_titles(_read(spark, root, "page"))


def dangling_link_rows(spark: SparkSession, root: str) -> DataFrame:
    """Link rows with a missing source or target, counted by kind."""
    return quality.dangling_link_rows(_tables(spark, root))


def wanted_pages(spark: SparkSession, root: str) -> DataFrame:
    """Linked titles that have no page."""
    return quality.wanted_pages(_tables(spark, root))


def link_target_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Link targets and link rows resolving to a page, per namespace."""
    return quality.link_target_resolution(_tables(spark, root))


def namespace_page_summary(spark: SparkSession, root: str) -> DataFrame:
    """Pages, redirects, links and length per namespace."""
    return quality.namespace_page_summary(
        _read(spark, root, "page"), _read(spark, root, "pagelinks"), _read(spark, root, "namespaces")
    )


def page_length_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact page-size percentiles per namespace."""
    return quality.page_length_percentiles(_read(spark, root, "page"))


def latest_article_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Current revision of each article."""
    return revisions.latest_article_revisions(_read(spark, root, "articles"))


def article_title_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Articles whose current title disagrees with the page table."""
    return revisions.article_title_mismatch(_read(spark, root, "articles"), _read(spark, root, "page"))


def contributor_edit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Edits and pages per named contributor."""
    return revisions.contributor_edit_counts(_read(spark, root, "articles"))


def revision_activity_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly editing activity."""
    return revisions.revision_activity_by_month(_read(spark, root, "articles"))


def page_latest_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Recorded latest revision against the exported revisions."""
    return revisions.page_latest_consistency(_read(spark, root, "articles"), _read(spark, root, "page"))


# --- link changes -------------------------------------------------------------


def apply_link_updates(spark: SparkSession, root: str) -> DataFrame:
    """The link table after merging the week of link changes into a new link store."""
    return run_apply_link_updates(spark, root, scratch_path(spark, "link-store"))


def validate_link_updates(spark: SparkSession, root: str) -> DataFrame:
    """Link-change messages that cannot be applied, counted by reason and set aside in a new folder."""
    return run_validate_link_updates(spark, root, scratch_path(spark, "rejected-messages"))


def late_link_updates(spark: SparkSession, root: str) -> DataFrame:
    """Daily lateness of link-change messages."""
    return updates.late_link_updates(_read(spark, root, "link_updates"))


def busiest_pages_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Pages with most link changes per hour, ties included."""
    return updates.busiest_pages_per_hour(_read(spark, root, "link_updates"), 3)


def link_churn_per_page(spark: SparkSession, root: str) -> DataFrame:
    """Per page, link changes and the net change of its outgoing links."""
    return updates.link_churn_per_page(_read(spark, root, "pagelinks"), _read(spark, root, "link_updates"))


def undone_link_insertions(spark: SparkSession, root: str) -> DataFrame:
    """Insertions deleted again within ten minutes."""
    return updates.undone_link_insertions(_read(spark, root, "link_updates"), 600)


def mutual_pairs_changes(spark: SparkSession, root: str) -> DataFrame:
    """Mutual pairs gained and lost over the week of link changes."""
    return link_changes.mutual_pairs_changes(_tables(spark, root), _read(spark, root, "link_updates"))


def mutual_pairs_after_updates(spark: SparkSession, root: str) -> DataFrame:
    """Mutual pairs over the link table after the week of link changes."""
    return link_changes.mutual_pairs_after_updates(_tables(spark, root), _read(spark, root, "link_updates"))


def link_history(spark: SparkSession, root: str) -> DataFrame:
    """Every period in which a link was present."""
    return history.link_history(_read(spark, root, "pagelinks"), _read(spark, root, "link_updates"))


def weekly_link_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Sizes of the weekly results, published to a new folder under the checkpoint folder."""
    return weekly_refresh.weekly_link_refresh(spark, _tables(spark, root), _read(spark, root, "link_updates"), scratch_path(spark, "weekly"))


def run_weekly_link_refresh(spark: SparkSession, root: str, messages_dir: str, results_dir: str) -> DataFrame:
    """Merge the messages into the link table, publish links and mutual pairs to a folder; return their sizes."""
    return weekly_refresh.weekly_link_refresh(spark, _tables(spark, root), spark.read.parquet(messages_dir), results_dir)


def run_import_table_dumps(spark: SparkSession, dump_root: str, tables_dir: str) -> DataFrame:
    """Load the dumps ``page.sql``, ``redirect.sql``, ... as Parquet tables into a folder; return their sizes."""
    dumps.import_table_dumps(spark, dumps.dump_folders(dump_root), tables_dir)
    return src.scan_link_tables(spark, tables_dir)


# --- approximate answers ------------------------------------------------------


def approx_distinct_link_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Quick estimate of distinct links, linking pages and targets."""
    return approx.approx_distinct_link_pairs(_read(spark, root, "pagelinks"))


def approx_distinct_linkers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct linking pages per link target."""
    return approx.approx_distinct_linkers(_read(spark, root, "pagelinks"))


def approx_indegree_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate in-degree percentiles over all pages."""
    return approx.approx_indegree_quantiles(_tables(spark, root))


def approx_top_link_targets(spark: SparkSession, root: str) -> DataFrame:
    """Link targets holding a large share of all link rows."""
    return approx.approx_top_link_targets(_read(spark, root, "pagelinks"))


def sampled_reciprocity_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Share of returned links estimated from a 1% sample of linking pages."""
    return approx.sampled_reciprocity_estimate(_tables(spark, root), 0.01)


# --- article text and titles --------------------------------------------------


def wikitext_links(spark: SparkSession, root: str) -> DataFrame:
    """Links written in each article's current text."""
    return text.wikitext_links(_read(spark, root, "articles"), _read(spark, root, "namespaces"))


def wikitext_links_missing_from_pagelinks(spark: SparkSession, root: str) -> DataFrame:
    """Written links that the link table does not record."""
    written = wikitext_links(spark, root)
    return text.wikitext_links_missing_from_pagelinks(
        written, _read(spark, root, "linktarget"), _read(spark, root, "pagelinks")
    )


def near_miss_titles(spark: SparkSession, root: str) -> DataFrame:
    """Link targets and redirect titles that match a page only after normalisation."""
    return text.near_miss_titles(
        _read(spark, root, "page"), _read(spark, root, "linktarget"), _read(spark, root, "redirect")
    )


def revision_link_changes(spark: SparkSession, root: str) -> DataFrame:
    """Links that each article revision added or removed, with editor and time."""
    return article_links.revision_link_changes(_read(spark, root, "articles"), _read(spark, root, "namespaces"))


def _article_tables(spark: SparkSession, root: str) -> list[DataFrame]:
    return [_read(spark, root, name) for name in ("articles", "namespaces", "page", "redirect")]


def broken_section_links(spark: SparkSession, root: str) -> DataFrame:
    """Links and redirects to sections that the target article doesn't have."""
    return article_links.broken_section_links(*_article_tables(spark, root))


def link_label_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Which pages each link label leads to, and how often."""
    return article_links.link_label_dictionary(*_article_tables(spark, root))


def title_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Page titles mentioned in each article's text, and whether the article links to them."""
    return mentions.title_mentions(_read(spark, root, "articles"), _tables(spark, root))


# --- tables for use outside the graph -------------------------------------------


def title_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """The ten most linked pages for everything a reader may have typed of a title."""
    return publishing.title_suggestions(_tables(spark, root))


def disambiguation_link_repairs(spark: SparkSession, root: str) -> DataFrame:
    """Links to disambiguation pages, with the page that was probably meant."""
    return publishing.disambiguation_link_repairs(_tables(spark, root))


def link_graph_export(spark: SparkSession, root: str) -> DataFrame:
    """The link graph with gapless vertex numbers and sorted neighbour lists."""
    return publishing.link_graph_export(_tables(spark, root))


def run_link_graph_export(spark: SparkSession, root: str, graph_dir: str) -> DataFrame:
    """Write the link graph as text files with its page ids beside them; return it as a table."""
    graph = stored(link_graph_export(spark, root), "graph")
    publishing.write_graph_files(graph, graph_dir)
    return graph


# --- whole-graph measures -----------------------------------------------------


def mutual_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of the mutual-link graph."""
    return graph_metrics.mutual_components(_tables(spark, root))


def strongly_connected_pages(spark: SparkSession, root: str) -> DataFrame:
    """Strongly connected components of the resolved link graph."""
    return graph_metrics.strongly_connected_pages(_tables(spark, root))


def link_distance_from_seed(spark: SparkSession, root: str) -> DataFrame:
    """Fewest clicks from the most linked page to every page it reaches."""
    return graph_metrics.link_distance_from_seed(_tables(spark, root))


def page_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of every page in the resolved link graph."""
    return graph_metrics.page_rank(_tables(spark, root))


def hits_scores(spark: SparkSession, root: str) -> DataFrame:
    """Hub and authority scores in the resolved link graph."""
    return graph_metrics.hits_scores(_tables(spark, root))


def mutual_core_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Core number of every page in the mutual-link graph."""
    return graph_metrics.mutual_core_numbers(_tables(spark, root))


def mutual_triangles(spark: SparkSession, root: str) -> DataFrame:
    """Triangles each page belongs to in the mutual-link graph."""
    return graph_metrics.mutual_triangles(_tables(spark, root))


def mutual_cliques(spark: SparkSession, root: str) -> DataFrame:
    """Groups of pages that all link to each other, as large as they get: topics for navigation boxes and reading lists."""
    return graph_metrics.mutual_cliques(_tables(spark, root))


def redirect_closure(spark: SparkSession, root: str) -> DataFrame:
    """Redirect chains followed to their final page, with loops detected."""
    return graph_metrics.redirect_closure(_tables(spark, root))


def redirect_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Every cycle among redirects, with its members."""
    return graph_metrics.redirect_cycles(_tables(spark, root))


def validate_link_tables(spark: SparkSession, root: str) -> DataFrame:
    """Failing rows of the four link tables, counted per table and rule; they and the others go to new folders."""
    return run_validate_link_tables(spark, root, scratch_path(spark, "failing-rows"), scratch_path(spark, "clean-tables"))


def run_validate_link_updates(spark: SparkSession, root: str, quarantine_dir: str) -> DataFrame:
    """Write link-change messages that cannot be applied, with reasons, to a folder; return the counts."""
    write_parquet(updates.validate_link_updates(_read(spark, root, "link_updates")), quarantine_dir)
    return updates.rejection_counts(spark.read.parquet(quarantine_dir))


def run_validate_link_tables(spark: SparkSession, root: str, quarantine_dir: str, clean_dir: str) -> DataFrame:
    """Write quarantined and clean rows of the link tables; return the failure counts."""
    flagged = validation.validate_link_tables(_tables(spark, root), _read(spark, root, "namespaces"))
    validation.write_validated(flagged, quarantine_dir, clean_dir)
    return validation.failure_counts(
        {name: spark.read.parquet(f"{quarantine_dir}/{name}") for name in flagged}
    )


# --- learned views ----------------------------------------------------------------


def link_communities(spark: SparkSession, root: str) -> DataFrame:
    """Communities of densely interlinked pages."""
    return learned.link_communities(_tables(spark, root))


def page_link_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """A vector per page from its link neighbourhood."""
    return learned.page_link_embeddings(_tables(spark, root))


def reciprocal_link_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each one-way link will be returned."""
    return learned.reciprocal_link_classifier(_tables(spark, root))


def new_link_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Likely new links per page, judged against the week's insertions."""
    return learned.new_link_prediction(_tables(spark, root), _read(spark, root, "link_updates"))


def similar_outlink_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of pages linking to nearly the same pages."""
    return learned.similar_outlink_pages(_tables(spark, root))


def two_hop_reach(spark: SparkSession, root: str) -> DataFrame:
    """Per page, distinct pages reachable within one and two clicks."""
    return graph_metrics.two_hop_reach(_tables(spark, root))


# --- stage utilities ----------------------------------------------------------------


def named_views(spark: SparkSession, root: str) -> DataFrame:
    """The redirect map through Spark SQL over the inputs registered as views."""
    return stages.redirect_map_by_sql(spark, _read(spark, root, "page"), _read(spark, root, "redirect"))


def persisted_stage(spark: SparkSession, root: str) -> DataFrame:
    """Counts of the page edges and their direct mutual pairs, from one cached edge relation."""
    edges = page_edges(spark, root)
    with stages.persisted_stage(edges) as cached:
        n_edges = cached.count()
        n_mutual = pair_ops.mutual_pairs(cached).count()
    return spark.createDataFrame([("E", n_edges), ("mutual_pairs", n_mutual)], "relation string, n_rows long")


def project_rename(spark: SparkSession, root: str) -> DataFrame:
    """The redirect table with descriptive column names."""
    return stages.project_rename(
        _read(spark, root, "redirect"),
        {"rd_from": "redirect_page_id", "rd_namespace": "target_namespace", "rd_title": "target_title"},
    )


def write_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Write the as-written pairs and then the mutual pairs to one new folder; read back the survivor."""
    out = scratch_path(spark, "pairs")
    tables = _tables(spark, root)
    write_parquet(page_pairs.page_pairs_as_written(tables), out)
    write_parquet(page_pairs.mutual_page_pairs(tables), out)
    return spark.read.parquet(out)


def run_apply_link_updates(spark: SparkSession, root: str, store_path: str, buckets: int = 64) -> DataFrame:
    """Merge the link changes under ``root`` into the link store at ``store_path``, in place.

    The store is created from ``pagelinks`` on first use.  Only new decisions are
    written, as added files, and running again with the same messages
    writes nothing.  Returns the current link set.
    """
    from linkgraph.streaming import link_store

    if _existing_table(spark, store_path) is None:
        link_store.init_link_store(_read(spark, root, "pagelinks"), store_path, buckets)
    link_store.merge_link_updates(spark, store_path, _read(spark, root, "link_updates"), buckets)
    return link_store.present_links(spark, store_path)


def _existing_table(spark: SparkSession, path: str) -> DataFrame | None:
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def cocited_page_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of pages that at least fifty pages link to together."""
    return graph_metrics.cocited_page_pairs(_tables(spark, root), 50)


def redirect_chain_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Redirects counted by chain length and outcome, per namespace."""
    return graph_metrics.redirect_chain_lengths(_tables(spark, root))


def link_target_title_history(spark: SparkSession, root: str) -> DataFrame:
    """First and last link change per linked title, and how many."""
    return updates.link_target_title_history(_read(spark, root, "link_updates"))
