"""Each query against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from linkgraph import jobs
from linkgraph.operators import (
    article_links,
    history,
    link_reports,
    mentions,
    publishing,
    quality,
    redirects,
    resolve,
    revisions,
    stages,
    text,
    updates,
    validation,
)
from linkgraph.plans import link_changes, page_pairs, weekly_refresh
from support import assert_matches_sql

CASES = {
    "mutual_page_pairs": page_pairs.MUTUAL_PAGE_PAIRS_SQL,
    "page_pairs_as_written": page_pairs.PAGE_PAIRS_AS_WRITTEN_SQL,
    "page_pairs_stage_counts": page_pairs.STAGE_COUNTS_SQL,
    "stage_previews": page_pairs.EDGE_PREVIEW_SQL,
    "redirect_map": resolve.REDIRECT_MAP_SQL,
    "link_target_pages": resolve.LINK_TARGET_PAGES_SQL,
    "page_edges": resolve.PAGE_EDGES_SQL,
    "resolve_edge_targets": resolve.RESOLVE_EDGE_TARGETS_SQL,
    "redirect_source_links": resolve.REDIRECT_SOURCE_LINKS_SQL,
    "canonical_pair_rows": page_pairs.CANONICAL_PAIR_ROWS_SQL,
    "reverse_edge_match": page_pairs.REVERSE_EDGE_MATCH_SQL,
    "undirected_pairs": page_pairs.UNDIRECTED_PAIRS_SQL,
    "mutual_pairs": page_pairs.MUTUAL_PAIRS_SQL,
    "distinct_pagelinks": page_pairs.DISTINCT_PAGELINKS_SQL,
    "page_link_degrees": link_reports.PAGE_LINK_DEGREES_SQL,
    "most_linked_pages": link_reports.MOST_LINKED_PAGES_SQL,
    "orphaned_pages": link_reports.ORPHANED_PAGES_SQL,
    "dead_end_pages": link_reports.DEAD_END_PAGES_SQL,
    "page_reciprocity": link_reports.PAGE_RECIPROCITY_SQL,
    "reciprocity_by_namespace": link_reports.RECIPROCITY_BY_NAMESPACE_SQL,
    "namespace_link_matrix": link_reports.NAMESPACE_LINK_MATRIX_SQL,
    "mutual_degree_histogram": link_reports.MUTUAL_DEGREE_HISTOGRAM_SQL,
    "mutual_pairs_by_namespace": link_reports.MUTUAL_PAIRS_BY_NAMESPACE_SQL,
    "self_linking_pages": link_reports.SELF_LINKING_PAGES_SQL,
    "mutual_pairs_with_titles": link_reports.MUTUAL_PAIRS_WITH_TITLES_SQL,
    "broken_redirects": redirects.BROKEN_REDIRECTS_SQL,
    "double_redirects": redirects.DOUBLE_REDIRECTS_SQL,
    "page_alias_counts": redirects.PAGE_ALIAS_COUNTS_SQL,
    "redirect_flag_mismatch": redirects.REDIRECT_FLAG_MISMATCH_SQL,
    "links_via_redirects": redirects.LINKS_VIA_REDIRECTS_SQL,
    "duplicate_page_titles": quality.DUPLICATE_PAGE_TITLES_SQL,
    "dangling_link_rows": quality.DANGLING_LINK_ROWS_SQL,
    "wanted_pages": quality.WANTED_PAGES_SQL,
    "link_target_resolution": quality.LINK_TARGET_RESOLUTION_SQL,
    "namespace_page_summary": quality.NAMESPACE_PAGE_SUMMARY_SQL,
    "page_length_percentiles": quality.PAGE_LENGTH_PERCENTILES_SQL,
    "latest_article_revisions": revisions.LATEST_ARTICLE_REVISIONS_SQL,
    "article_title_mismatch": revisions.ARTICLE_TITLE_MISMATCH_SQL,
    "contributor_edit_counts": revisions.CONTRIBUTOR_EDIT_COUNTS_SQL,
    "revision_activity_by_month": revisions.REVISION_ACTIVITY_BY_MONTH_SQL,
    "page_latest_consistency": revisions.PAGE_LATEST_CONSISTENCY_SQL,
    "apply_link_updates": updates.APPLY_LINK_UPDATES_SQL,
    "validate_link_updates": updates.VALIDATE_LINK_UPDATES_SQL,
    "late_link_updates": updates.LATE_LINK_UPDATES_SQL,
    "busiest_pages_per_hour": updates.BUSIEST_PAGES_PER_HOUR_SQL,
    "link_churn_per_page": updates.LINK_CHURN_PER_PAGE_SQL,
    "undone_link_insertions": updates.UNDONE_LINK_INSERTIONS_SQL,
    "link_target_title_history": updates.LINK_TARGET_TITLE_HISTORY_SQL,
    "mutual_pairs_changes": link_changes.MUTUAL_PAIRS_CHANGES_SQL,
    "wikitext_links": text.WIKITEXT_LINKS_SQL,
    "wikitext_links_missing_from_pagelinks": text.WIKITEXT_LINKS_MISSING_FROM_PAGELINKS_SQL,
    "near_miss_titles": text.NEAR_MISS_TITLES_SQL,
    "revision_link_changes": article_links.REVISION_LINK_CHANGES_SQL,
    "broken_section_links": article_links.BROKEN_SECTION_LINKS_SQL,
    "link_label_dictionary": article_links.LINK_LABEL_DICTIONARY_SQL,
    "title_mentions": mentions.TITLE_MENTIONS_SQL,
    "link_history": history.LINK_HISTORY_SQL,
    "weekly_link_refresh": weekly_refresh.WEEKLY_LINK_REFRESH_SQL,
    "title_suggestions": publishing.TITLE_SUGGESTIONS_SQL,
    "disambiguation_link_repairs": publishing.DISAMBIGUATION_LINK_REPAIRS_SQL,
    "link_graph_export": publishing.LINK_GRAPH_EXPORT_SQL,
    "validate_link_tables": validation.VALIDATE_LINK_TABLES_SQL,
    "named_views": resolve.REDIRECT_MAP_SQL,
    "persisted_stage": page_pairs.PERSISTED_STAGE_SQL,
    "project_rename": stages.PROJECT_RENAME_SQL,
    "write_pairs": page_pairs.MUTUAL_PAGE_PAIRS_SQL,
    "mutual_pairs_after_updates": link_changes.MUTUAL_PAIRS_AFTER_UPDATES_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_dir, name, folder):
    root = os.path.join(data_dir, folder)
    df = getattr(jobs, name)(spark, root)
    assert_matches_sql(df, root, CASES[name])
