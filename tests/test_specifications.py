"""Check that each query expressible in SQL matches the result of running its SQL specification in DuckDB."""

import pytest

from emberlake.plans.queries import discover_queries
from emberlake.plans.specifications import load_sql_specification
from tests.support import assert_matches_sql

AUDIT_STATEMENTS = {
    "audit_action_surprise": "action_surprise",
    "audit_caller_sessions": "caller_sessions",
    "audit_cross_account_access": "cross_account_access",
    "audit_daily_activity": "daily_activity",
    "audit_delegated_activity": "delegated_activity",
    "audit_delivery_lag": "delivery_lags",
    "audit_denied_bursts": "denied_bursts",
    "audit_event_dedup": "distinct_events",
    "audit_file_validation": "file_findings",
    "audit_frequent_addresses_approx": "frequent_addresses",
    "audit_identity_flatten": "flat_identities",
    "audit_incident_timeline": "incident_timeline",
    "audit_linked_callers": "linked_callers",
    "audit_logins_without_mfa": "logins_without_mfa",
    "audit_map_entries": "map_entries",
    "audit_new_source_addresses": "new_source_addresses",
    "audit_refused_then_allowed": "refused_then_allowed",
    "audit_resource_last_change": "last_changes",
    "audit_role_chain_origin": "role_chain_origins",
    "audit_schema_drift": "undeclared_keys",
    "audit_stream_error_windows": "error_windows",
    "audit_stream_findings": "findings",
    "audit_stream_key_usage": "key_usage",
    "audit_table_count": "table_shape",
    "audit_top_callers": "top_callers",
}
QUERIES = discover_queries()


@pytest.mark.parametrize("name", AUDIT_STATEMENTS)
def test_audit_query_matches_sql_specification(spark, data_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, data_dir),
        load_sql_specification("audit", AUDIT_STATEMENTS[name]),
        data_dir,
    )
