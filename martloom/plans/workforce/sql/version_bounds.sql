-- The records that differ from their predecessor, each valid until the record after it.
SELECT r.entity, r.id, r.place, r.raw_sk, r.change_ts AS valid_from,
       if(later.place IS NULL, TIMESTAMP '9999-12-31 23:59:59', later.change_ts - INTERVAL 1 SECOND) AS valid_to,
       later.place IS NULL AS is_current
FROM ${record_sequence} r
LEFT JOIN ${record_sequence} earlier
    ON earlier.entity = r.entity AND earlier.id IS NOT DISTINCT FROM r.id AND earlier.place = r.place - 1
LEFT JOIN ${record_sequence} later
    ON later.entity = r.entity AND later.id IS NOT DISTINCT FROM r.id AND later.place = r.place + 1
WHERE earlier.attr_hash IS DISTINCT FROM r.attr_hash
