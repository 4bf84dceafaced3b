SELECT grain, date_trunc(grain, order_date)::DATE AS period_start, count(*) AS sale_count,
       sum(quantity)::BIGINT AS units, sum(total_price) AS revenue
FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter', 'year']) AS grain FROM stored_facts)
GROUP BY ALL
