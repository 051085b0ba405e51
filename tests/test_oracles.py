"""Each query equals its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest
from compare import assert_same, duck
from folders import roots

from ledgerlens.plans import records, reviews, text, topics, transactions

CASES = {
    "transactions_clean": (transactions.transactions_clean, transactions.TRANSACTIONS_CLEAN_SQL),
    "transactions_quarantine": (
        transactions.transactions_quarantine, transactions.TRANSACTIONS_QUARANTINE_SQL),
    "account_totals": (transactions.account_totals, transactions.ACCOUNT_TOTALS_SQL),
    "daily_account_totals": (
        transactions.daily_account_totals, transactions.DAILY_ACCOUNT_TOTALS_SQL),
    "sliding_account_amount": (
        transactions.sliding_account_amount, transactions.SLIDING_ACCOUNT_AMOUNT_SQL),
    "account_running_total": (
        transactions.account_running_total, transactions.ACCOUNT_RUNNING_TOTAL_SQL),
    "account_running_max": (
        transactions.account_running_max, transactions.ACCOUNT_RUNNING_MAX_SQL),
    "alerts_strict": (transactions.alerts_strict, transactions.ALERTS_STRICT_SQL),
    "alerts_strict_stale_deadlines": (
        transactions.alerts_strict_stale_deadlines, transactions.ALERTS_STRICT_STALE_DEADLINES_SQL),
    "small_large_pairs": (transactions.small_large_pairs, transactions.SMALL_LARGE_PAIRS_SQL),
    "transaction_alerts": (transactions.transaction_alerts, transactions.TRANSACTION_ALERTS_SQL),
    "transaction_alerts_arrival_time": (
        transactions.transaction_alerts_arrival_time,
        transactions.TRANSACTION_ALERTS_ARRIVAL_TIME_SQL),
    "keyed_state_processor": (
        transactions.keyed_state_processor, transactions.TRANSACTION_ALERTS_SQL),
    "alert_counts_per_account": (
        transactions.alert_counts_per_account, transactions.ALERT_COUNTS_PER_ACCOUNT_SQL),
    "alert_counts_hourly": (
        transactions.alert_counts_hourly, transactions.ALERT_COUNTS_HOURLY_SQL),
    "alert_rule_state": (transactions.alert_rule_state, transactions.ALERT_RULE_STATE_SQL),
    "alert_rule_diff": (transactions.alert_rule_diff, transactions.ALERT_RULE_DIFF_SQL),
    "alert_threshold_backtest": (reviews.alert_threshold_backtest, reviews.ALERT_THRESHOLD_BACKTEST_SQL),
    "watermark_delay_costs": (reviews.watermark_delay_costs, reviews.WATERMARK_DELAY_COSTS_SQL),
    "alert_followup_spend": (reviews.alert_followup_spend, reviews.ALERT_FOLLOWUP_SPEND_SQL),
    "account_alert_rate_daily": (reviews.account_alert_rate_daily, reviews.ACCOUNT_ALERT_RATE_DAILY_SQL),
    "merchant_alert_summary": (reviews.merchant_alert_summary, reviews.MERCHANT_ALERT_SUMMARY_SQL),
    "stolen_card_merchants": (reviews.stolen_card_merchants, reviews.STOLEN_CARD_MERCHANTS_SQL),
    "card_testing_runs": (reviews.card_testing_runs, reviews.CARD_TESTING_RUNS_SQL),
    "alert_change_log": (reviews.alert_change_log, reviews.ALERT_CHANGE_LOG_SQL),
    "topic_offset_audit": (topics.topic_offset_audit, topics.TOPIC_OFFSET_AUDIT_SQL),
    "word_tokens": (text.word_tokens, text.WORD_TOKENS_SQL),
    "word_count": (text.word_count, text.WORD_COUNT_SQL),
    "whitespace_tokens": (text.whitespace_tokens, text.WHITESPACE_TOKENS_SQL),
    "whitespace_word_count": (text.whitespace_word_count, text.WHITESPACE_WORD_COUNT_SQL),
    "running_word_count": (text.running_word_count, text.RUNNING_WORD_COUNT_SQL),
    "sliding_word_count": (text.sliding_word_count, text.SLIDING_WORD_COUNT_SQL),
    "sliding_word_count_corrections": (text.sliding_word_count_corrections, text.SLIDING_WORD_COUNT_CORRECTIONS_SQL),
    "tumbling_word_count": (text.tumbling_word_count, text.TUMBLING_WORD_COUNT_SQL),
    "adults": (records.adults, records.ADULTS_SQL),
    "running_max": (records.running_max, records.RUNNING_MAX_SQL),
    "running_max_max_row": (records.running_max_max_row, records.RUNNING_MAX_MAX_ROW_SQL),
    "triple_key_max": (records.triple_key_max, records.TRIPLE_KEY_MAX_SQL),
    "item_feed_map": (records.item_feed_map, records.ITEM_FEED_MAP_SQL),
    "item_feed_validate": (records.item_feed_validate, records.ITEM_FEED_VALIDATE_SQL),
    "item_id_counts": (records.item_id_counts, records.ITEM_ID_COUNTS_SQL),
    "item_id_running_count": (records.item_id_running_count, records.ITEM_ID_RUNNING_COUNT_SQL),
    "sliding_item_count": (records.sliding_item_count, records.SLIDING_ITEM_COUNT_SQL),
}

ROOTS = roots("sf0.01", "odd")


@pytest.mark.parametrize("root", ROOTS, ids=lambda r: r.rsplit("/", 1)[-1])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, root):
    fn, sql = CASES[name]
    assert_same(fn(spark, root), duck(root), sql)
