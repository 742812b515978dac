WITH writes AS (
    SELECT DISTINCT write_id, doc_id, CASE WHEN json_valid(request) THEN request::JSON END AS j
    FROM doc_writes WHERE op IN ('insert', 'replace')
), checked AS (
    SELECT write_id, doc_id, if(json_type(j) = 'OBJECT', list_filter([
        if(json_type(j, '$.title') = 'VARCHAR', NULL, 'title'),
        if((j ->> '$.category') IN ('politics', 'sports', 'technology', 'entertainment',
                                    'business', 'health', 'science'), NULL, 'category'),
        CASE WHEN json_type(j, '$.metrics') IS DISTINCT FROM 'OBJECT' THEN 'metrics'
             WHEN json_type(j, '$.metrics.views') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              AND try_cast(j ->> '$.metrics.views' AS DOUBLE) >= 0 THEN NULL
             ELSE 'views' END,
        CASE WHEN coalesce(json_type(j, '$.metadata.tags'), 'NULL') = 'NULL' THEN NULL
             WHEN json_type(j, '$.metadata.tags') = 'ARRAY'
              AND list_has_all(['VARCHAR'], json_type(j, '$.metadata.tags[*]')) THEN NULL
             ELSE 'tags' END
    ], lambda rule: rule IS NOT NULL), ['unreadable']) AS reasons
    FROM writes
)
SELECT write_id, doc_id, reasons = [] AS accepted, reasons FROM checked
