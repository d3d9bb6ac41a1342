"""Registry of jobs that run on a source folder, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from cinefold.plans import (
    acceptance,
    capacity,
    capture,
    credit_graph,
    deltas,
    documents,
    exports,
    learning,
    paging,
    polling,
    quality,
    rejects,
    related,
    repair,
    serving,
    stored,
    sync,
)
from cinefold.streaming import indexing, monitors

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        sync.sync_movies,
        sync.sync_persons,
        sync.sync_genres,
        sync.sync_cycle,
        sync.sync_single_edit,
        sync.backfill_indexes,
        sync.backfill_paged_indexes,
        sync.sliced_catch_up,
        sync.cursor_advance,
        polling.changed_rows,
        polling.films_via_persons,
        polling.films_via_genres,
        polling.affected_films,
        documents.movie_documents,
        documents.person_documents,
        documents.genre_documents,
        rejects.rejected_documents,
        rejects.reject_causes,
        exports.bulk_export,
        exports.film_credits_flat,
        exports.film_names_by_role,
        exports.pack_unpack_pairs,
        exports.person_films_by_role,
        paging.paged_film_lists,
        capture.merge_entity_changes,
        capture.merge_link_changes,
        capture.film_history,
        capture.missed_changes,
        deltas.minimal_index_delta,
        deltas.sync_paged_indexes,
        deltas.movie_partial_updates,
        deltas.sync_drift_audit,
        repair.reindex_listed_ids,
        repair.sync_cascade_titles,
        repair.sync_link_changes,
        repair.retry_rejects,
        repair.purge_index,
        repair.reindex_and_switch,
        stored.upsert_by_id,
        stored.index_rollback,
        stored.validate_stored_documents,
        stored.flatten_stored_documents,
        stored.index_reconcile,
        stored.stale_embedded_labels,
        stored.cross_index_consistency,
        acceptance.index_acceptance_checks,
        quality.link_integrity,
        quality.source_profile,
        quality.credits_left_out,
        capacity.change_fanout,
        capacity.sync_run_report,
        capacity.approx_document_sizes,
        capacity.largest_documents,
        capacity.approx_commit_lag,
        capacity.lookback_coverage,
        capacity.approx_daily_reindex_load,
        capacity.approx_hot_keys,
        serving.genre_facets,
        serving.top_movies_per_genre,
        credit_graph.reindex_components,
        credit_graph.change_ripple,
        credit_graph.search_boost_scores,
        credit_graph.duplicate_person_clusters,
        learning.suggest_genres,
        learning.predict_ratings,
        related.related_movies,
        indexing.stream_sync,
        indexing.stream_rename_propagation,
        indexing.stream_index_maintenance,
        indexing.stream_index_upsert,
        monitors.stream_change_rates,
        monitors.stream_edit_bursts,
        monitors.stream_new_film_links,
        monitors.stream_genre_membership,
    )
}
