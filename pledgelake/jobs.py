"""Registry of the jobs that run on a directory of tables, keyed by job name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from pledgelake.audits import business_rules, constraints, preflight
from pledgelake.graphs import accounts, co_backing, communities, influence
from pledgelake.models import (
    campaigns,
    project_types,
    recommendations,
    refund_risk,
    segments,
)
from pledgelake.plans import (
    differences,
    exports,
    ingest,
    limits,
    maintenance,
    pledge_traffic,
    refunds,
    replay,
    restore,
    schedule,
)
from pledgelake.reports import (
    abuse,
    backers,
    funding,
    projects,
    rankings,
    settlement,
    superbackers,
    table_functions,
)
from pledgelake.sketches import audiences, distributions, twins
from pledgelake.streaming import claims, pledges, traffic

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        ingest.bulk_load,
        ingest.add_users,
        ingest.add_projects,
        ingest.add_pledges,
        ingest.verify_users,
        ingest.post_updates,
        ingest.add_employees,
        ingest.add_project_types,
        ingest.append_rows,
        ingest.assign_ids,
        ingest.load_with_generated_ids,
        ingest.insert_rows,
        limits.enforce_length_limits,
        limits.enforce_insert_limits,
        refunds.request_refunds,
        refunds.decide_refunds,
        refunds.auto_reject,
        refunds.refund_cycle,
        maintenance.edit_users,
        maintenance.edit_projects,
        maintenance.edit_pledges,
        maintenance.update_rows,
        maintenance.rekey_users,
        maintenance.rekey_project_types,
        maintenance.rekey_projects,
        maintenance.delete_rows,
        maintenance.delete_projects_cascade,
        pledge_traffic.pledge_cycle,
        replay.replay_submissions,
        schedule.run_schedule,
        exports.load_tables,
        exports.save_tables,
        exports.purge_orphans,
        differences.diff_export,
        restore.restore_export,
        preflight.not_null_violations,
        preflight.check_violations,
        preflight.primary_key_violations,
        constraints.foreign_key_violations,
        constraints.length_violations,
        constraints.users_without_role,
        constraints.projects_without_reward,
        constraints.constraint_violations,
        constraints.constraint_summary,
        business_rules.check_pledge_minimum,
        business_rules.check_pledge_window,
        business_rules.stored_rule_breaches,
        funding.project_funding,
        funding.recent_successes,
        funding.days_to_goal,
        funding.funding_curve,
        funding.reward_tier_uptake,
        rankings.find_top_success,
        rankings.find_top_popular,
        rankings.type_leaderboards,
        superbackers.verified_backers,
        superbackers.broad_backers,
        superbackers.high_value_backers,
        superbackers.find_superbackers,
        superbackers.superbacker_history,
        table_functions.register_sql_functions,
        table_functions.progress_at_updates,
        settlement.pledge_status,
        settlement.project_settlement,
        settlement.refund_backlog,
        settlement.employee_workload,
        abuse.self_backing,
        abuse.duplicate_accounts,
        abuse.mutual_backing,
        projects.silent_projects,
        projects.pledges_after_updates,
        projects.creator_track_record,
        projects.open_projects_by_day,
        backers.backer_portfolio,
        backers.pledge_cube,
        backers.backer_cohort_retention,
        pledges.stream_pledge_intake,
        pledges.stream_goal_alerts,
        claims.stream_refund_requests,
        claims.stream_refund_turnaround,
        traffic.stream_submission_rates,
        traffic.stream_trending_projects,
        traffic.stream_backer_sessions,
        accounts.shared_card_rings,
        accounts.resolve_email_chains,
        influence.creator_influence,
        influence.committed_core,
        co_backing.co_backed_projects,
        communities.backer_communities,
        audiences.approx_active_backers,
        audiences.approx_audience_overlap,
        twins.approx_twin_audiences,
        distributions.approx_pledge_quantiles,
        distributions.approx_heavy_hitters,
        campaigns.predict_project_success,
        campaigns.forecast_final_total,
        refund_risk.predict_refund_requests,
        recommendations.recommend_projects,
        segments.segment_backers,
        project_types.suggest_project_type,
    )
}
