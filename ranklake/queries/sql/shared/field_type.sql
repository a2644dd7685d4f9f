CASE WHEN bool_and(kind = 'BIGINT') THEN 'bigint'
     WHEN bool_and(kind IN ('BIGINT', 'DOUBLE')) THEN 'double'
     WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
     WHEN bool_and(kind = 'ARRAY') THEN 'array'
     WHEN bool_and(kind = 'OBJECT') THEN 'struct' ELSE 'string' END
