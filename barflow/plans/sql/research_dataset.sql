-- uses: decision_features, decision_events, triple_barrier_labels, publish_approved_bars
SELECT features.*, label, label_end_time
FROM decision_features AS features
JOIN decision_events USING (symbol, decision_time)
JOIN triple_barrier_labels USING (symbol, decision_time)
SEMI JOIN publish_approved_bars AS released
    ON released.symbol = features.symbol AND timeframe = 'M15'
    AND datetime_market = features.decision_time - INTERVAL 15 MINUTE
WHERE status = 'eligible'
