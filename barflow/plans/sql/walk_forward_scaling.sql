-- uses: decisions
WITH ranges AS (
    SELECT symbol, decision_time, date, high - low AS range_points,
        date_trunc('week', date)::DATE AS fold_start
    FROM decisions
), folds AS (
    SELECT fold.symbol, fold.fold_start, count(range_points) AS train_rows,
        avg(range_points) AS train_mean,
        CASE WHEN count(DISTINCT range_points) > 1 THEN stddev_pop(range_points) END AS train_std
    FROM (SELECT DISTINCT symbol, fold_start FROM ranges) AS fold
    LEFT JOIN ranges AS train ON train.symbol = fold.symbol
        AND train.date >= fold.fold_start - 84 AND train.date < fold.fold_start
    GROUP BY ALL
)
SELECT symbol, decision_time, range_points, fold_start, train_rows, train_mean, train_std,
    (range_points - train_mean) / train_std AS range_z
FROM ranges JOIN folds USING (symbol, fold_start)
