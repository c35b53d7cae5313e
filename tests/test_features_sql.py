"""Feature jobs against their equivalent SQL, on the regular and the odd tables."""

import pytest

from riskfold.plans import credit_features as cf
from riskfold.plans import model_matrix as mm
from riskfold.plans import profiling as pf
from riskfold.streaming import requests as rq
from tests.conftest import compare_with_sql

CASES = [
    (cf.payment_lines_job, None, ["SK_ID_PREV", "SK_ID_CURR", "NUM_INSTALMENT_NUMBER", "PAYMENT_PERC", "PAYMENT_DIFF", "DPD", "DBD"]),
    (cf.installment_features_job, cf.INSTALLMENT_FEATURES_SQL, None),
    (cf.pos_cash_features_job, cf.POS_CASH_FEATURES_SQL, None),
    (cf.bureau_balance_rollup_job, cf.BUREAU_BALANCE_ROLLUP_SQL, None),
    (cf.previous_day_cleanup_job, cf.PREVIOUS_DAY_CLEANUP_SQL, None),
    (cf.applicant_age_years_job, cf.APPLICANT_AGE_YEARS_SQL, None),
    (cf.history_counts_job, cf.HISTORY_COUNTS_SQL, None),
    (cf.two_level_status_shares_job, cf.TWO_LEVEL_STATUS_SHARES_SQL, None),
    (cf.one_hot_levels_job, cf.ONE_HOT_LEVELS_SQL, None),
    (cf.category_shares_job, cf.CATEGORY_SHARES_SQL, None),
    (pf.column_dictionary_duplicates_job, pf.COLUMN_DICTIONARY_DUPLICATES_SQL, None),
    (pf.describe_top_features_job, pf.DESCRIBE_TOP_FEATURES_SQL, None),
    (pf.class_balance_job, pf.CLASS_BALANCE_SQL, None),
    (pf.preview_rows_job, pf.PREVIEW_ROWS_SQL, None),
    (pf.table_shapes_job, pf.TABLE_SHAPES_SQL, None),
    (pf.null_counts_job, pf.NULL_COUNTS_SQL, None),
    (mm.narrow_column_types_job, mm.NARROW_COLUMN_TYPES_SQL, None),
    (mm.applicant_lookup_job, mm.APPLICANT_LOOKUP_SQL, None),
    (rq.parse_score_responses_job, rq.PARSE_SCORE_RESPONSES_SQL, None),
    (rq.parse_score_requests_job, rq.PARSE_SCORE_REQUESTS_SQL, None),
    (pf.repeated_row_counts_job, pf.REPEATED_ROW_COUNTS_SQL, None),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, request, which, job, sql, cols):
    root = request.getfixturevalue(which)
    if sql is None:
        sql = f"SELECT {', '.join(cols)} FROM ({cf.PAYMENT_LINES_SQL})"
    compare_with_sql(job(spark, root), root, sql)
