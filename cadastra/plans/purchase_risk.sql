-- Purchase risk, stated directly: every ownership case paired with every
-- settled mortgage on its unit, the pairs at the smallest gap kept, joined to
-- priced titles and labelled by any seizure on the unit.  DuckDB dialect.
WITH
done_cases AS (
  SELECT case_id, TRY_CAST(completed_at AS TIMESTAMP) AS done_at
  FROM cases
  WHERE regexp_full_match(regexp_replace(status, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+')
    AND TRY_CAST(regexp_replace(status, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) = 1
    AND unit_id IS NOT NULL
    AND regexp_full_match(completed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
    AND TRY_CAST(completed_at AS TIMESTAMP) IS NOT NULL
),
settled AS (
  SELECT m.mortgage_id, m.case_id AS mortgage_case_id, m.unit_id,
         TRY_CAST(m.start_at AS TIMESTAMP) AS start_at,
         TRY_CAST(m.end_at AS TIMESTAMP) AS end_at,
         TRY_CAST(regexp_replace(m.amount, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) AS amount,
         d.done_at
  FROM mortgages m JOIN done_cases d ON m.case_id = d.case_id
  WHERE m.unit_id IS NOT NULL
    AND regexp_full_match(regexp_replace(m.amount, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
    AND TRY_CAST(regexp_replace(m.amount, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) > 0
    AND regexp_full_match(m.start_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
    AND TRY_CAST(m.start_at AS TIMESTAMP) IS NOT NULL
    AND regexp_full_match(m.end_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
    AND TRY_CAST(m.end_at AS TIMESTAMP) IS NOT NULL
),
purchases AS (
  SELECT case_id, unit_id, TRY_CAST(completed_at AS TIMESTAMP) AS done_at
  FROM cases
  WHERE TRY_CAST(regexp_replace(replace(right_type, '4,6,8', '4'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) IN (4, 6, 8)
    AND regexp_full_match(regexp_replace(replace(right_type, '4,6,8', '4'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+')
    AND unit_id IS NOT NULL
    AND regexp_full_match(completed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
    AND TRY_CAST(completed_at AS TIMESTAMP) IS NOT NULL
),
pairs AS (
  SELECT p.case_id, p.unit_id, s.mortgage_id, s.mortgage_case_id, s.amount, s.start_at, s.end_at,
         abs(epoch_ms(s.done_at) - epoch_ms(p.done_at)) AS gap_ms
  FROM purchases p JOIN settled s ON p.unit_id = s.unit_id
),
nearest AS (
  SELECT * FROM pairs
  WHERE gap_ms = (SELECT min(gap_ms) FROM pairs q WHERE q.case_id = pairs.case_id)
),
priced AS (
  SELECT case_id, TRY_CAST(regexp_replace(price, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) AS price
  FROM titles
  WHERE regexp_full_match(regexp_replace(price, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
    AND TRY_CAST(regexp_replace(price, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) > 0
),
seized_units AS (SELECT DISTINCT unit_id FROM seizures WHERE unit_id IS NOT NULL)
SELECT n.case_id,
       CAST(CASE WHEN su.unit_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS seized,
       n.unit_id,
       t.price / 10000.0 / n.amount AS price_to_loan,
       CASE WHEN floor((epoch_ms(n.end_at) - epoch_ms(n.start_at)) / 31536000000.0 + 0.5) = 0 THEN NULL
            ELSE t.price / 10000.0 / floor((epoch_ms(n.end_at) - epoch_ms(n.start_at)) / 31536000000.0 + 0.5) / n.amount
       END AS annual_ratio,
       n.mortgage_case_id
FROM nearest n
JOIN priced t ON t.case_id = n.case_id
LEFT JOIN seized_units su ON su.unit_id = n.unit_id
