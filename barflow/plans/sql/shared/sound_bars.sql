-- Latest bars with complete, positive and consistent prices.
-- uses: latest_bars
SELECT *, clock::DATE AS date FROM latest_bars
WHERE low > 0 AND open BETWEEN low AND high AND close BETWEEN low AND high
