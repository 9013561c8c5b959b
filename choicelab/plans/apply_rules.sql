-- Action and rule of the first matching default rule for every enriched lead.
WITH arr AS (
  SELECT batch_id, run_id, received_at, CAST(received_at AS DATE) AS as_of,
         CASE WHEN json_type(body, '$.leads') = 'ARRAY' THEN json_extract(body, '$.leads')
              WHEN json_type(body, '$.entities') = 'ARRAY' THEN json_extract(body, '$.entities') END AS a
  FROM lead_batches WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
el AS (
  SELECT batch_id, run_id, received_at, as_of, CAST(p.position AS INTEGER) AS position,
         json_extract(a, '$[' || p.position || ']') AS lead
  FROM arr, LATERAL (SELECT unnest(range(CAST(json_array_length(a) AS BIGINT))) AS position) p
  WHERE a IS NOT NULL
),
obj AS (SELECT * FROM el WHERE json_type(lead) = 'OBJECT'),
raw AS (
  SELECT *,
    coalesce(json_type(lead, '$.entity_id') = 'NULL' OR json_type(lead, '$.company') = 'NULL'
      OR json_type(lead, '$.role') = 'NULL' OR json_type(lead, '$.source') = 'NULL'
      OR json_type(lead, '$.signup_date') = 'NULL' OR json_type(lead, '$.request_email') = 'NULL', false) AS has_null,
    CASE WHEN json_type(lead, '$.request_email') IS NULL THEN false
         WHEN json_type(lead, '$.request_email') = 'BOOLEAN' THEN json_extract_string(lead, '$.request_email') = 'true'
         WHEN json_type(lead, '$.request_email') = 'VARCHAR' THEN
           CASE WHEN lower(json_extract_string(lead, '$.request_email')) IN ('yes', 'true', 'on', '1') THEN true
                WHEN lower(json_extract_string(lead, '$.request_email')) IN ('no', 'false', 'off', '0') THEN false END
         WHEN json_type(lead, '$.request_email') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN
           CASE WHEN CAST(json_extract_string(lead, '$.request_email') AS DOUBLE) = 1 THEN true
                WHEN CAST(json_extract_string(lead, '$.request_email') AS DOUBLE) = 0 THEN false END
    END AS email,
    coalesce(json_extract_string(lead, '$.entity_id'), 'unknown') AS eid,
    coalesce(json_extract_string(lead, '$.company'), '') AS company,
    coalesce(json_extract_string(lead, '$.role'), '') AS role,
    coalesce(json_extract_string(lead, '$.source'), '') AS source,
    coalesce(json_extract_string(lead, '$.signup_date'), '') AS signup
  FROM obj
),
parts AS (
  SELECT *,
    CASE replace(lower(company), ' ', '') WHEN 'techcorp' THEN 'mid' WHEN 'startupinc' THEN 'small'
         WHEN 'oldco' THEN 'small' WHEN 'bigenterprise' THEN 'enterprise' ELSE 'unknown' END AS size,
    coalesce(CASE WHEN regexp_full_match(signup, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                  THEN as_of - CAST(try_strptime(signup, '%Y-%m-%d') AS DATE) END, 999) AS days,
    CASE source WHEN 'organic' THEN 'high' WHEN 'referral' THEN 'high' WHEN 'paid_ad' THEN 'medium'
         ELSE 'low' END AS tier
  FROM raw
),
enriched AS (
  SELECT batch_id, position, run_id, received_at, as_of, lead,
    CASE WHEN json_type(lead, '$.entity_id') = 'NULL' THEN NULL ELSE eid END AS raw_entity_id,
    NOT has_null AND email IS NOT NULL AS ok,
    eid, email, company = '' OR role = '' OR signup = '' AS missing, size, CAST(days AS INTEGER) AS days, tier,
    CAST(least(100,
      CASE lower(role) WHEN 'cto' THEN 30 WHEN 'ceo' THEN 30 WHEN 'vp sales' THEN 30 WHEN 'founder' THEN 25
           WHEN 'director' THEN 20 WHEN 'manager' THEN 15 WHEN 'pm' THEN 15 WHEN 'engineer' THEN 10 ELSE 5 END
      + CASE tier WHEN 'high' THEN 20 WHEN 'medium' THEN 10 ELSE 5 END
      + CASE WHEN days <= 7 THEN 30 WHEN days <= 30 THEN 20 WHEN days <= 90 THEN 10 ELSE 0 END
      + CASE size WHEN 'enterprise' THEN 15 WHEN 'mid' THEN 10 ELSE 0 END) AS INTEGER) AS score
  FROM parts
)
,
routed AS (
  SELECT *,
    CASE WHEN missing THEN 'flag_for_review'
         WHEN tier = 'low' AND days > 365 THEN 'delete_lead'
         WHEN email THEN 'send_external_email'
         WHEN score >= 70 AND days <= 14 THEN 'priority_outreach'
         WHEN score >= 40 THEN 'standard_sequence'
         WHEN score < 40 AND days > 90 THEN 'deprioritize'
         ELSE 'standard_sequence' END AS action,
    CASE WHEN missing THEN 'missing_fields'
         WHEN tier = 'low' AND days > 365 THEN 'stale_cold_lead'
         WHEN email THEN 'request_email'
         WHEN score >= 70 AND days <= 14 THEN 'high_value_recent'
         WHEN score >= 40 THEN 'medium_value'
         WHEN score < 40 AND days > 90 THEN 'low_value_old'
         ELSE 'default' END AS rule_matched
  FROM enriched WHERE ok
),
gated AS (
  SELECT *,
    CASE WHEN action IN ('priority_outreach', 'standard_sequence', 'deprioritize', 'flag_for_review') THEN 'allowed'
         WHEN action = 'send_external_email' THEN 'approval_required' ELSE 'blocked' END AS permission,
    row_number() OVER (PARTITION BY eid, as_of ORDER BY received_at, batch_id, position) = 1 AS inserted
  FROM routed
),
results AS (
  SELECT batch_id, position, run_id, eid AS entity_id, as_of, 'processed' AS status,
         CAST(NULL AS VARCHAR) AS error_type, action, rule_matched, permission, inserted, received_at
  FROM gated
  UNION ALL
  SELECT batch_id, position, run_id, raw_entity_id, as_of, 'failed', 'enrichment_error',
         NULL, NULL, NULL, false, received_at
  FROM enriched WHERE NOT ok
)

SELECT batch_id, position, action, rule_matched FROM gated
