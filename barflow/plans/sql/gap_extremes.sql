-- uses: stepped_bars
SELECT symbol, timeframe, clock AS datetime_raw_clock, audit_clock AS datetime_utc_to_market,
    prev_clock AS prev_datetime_raw_clock, minutes_since_prev, width AS expected_minutes,
    open, prev_close, open - prev_close AS gap_points
FROM stepped_bars WHERE minutes_since_prev > width
QUALIFY row_number()
    OVER (PARTITION BY symbol, timeframe ORDER BY minutes_since_prev DESC, time) <= 25
