-- Tokens: lower-cased text split at each single white-space character, trailing empty
-- tokens dropped.  Bucket: non-negative remainder modulo 1000 of the signed MurmurHash3
-- x86 32-bit hash (seed 42) of the token's UTF-8 bytes, computed here block by block.
-- Per bucket: distinct training tokens in it and their occurrences.
WITH src AS (
  SELECT row_number() OVER () AS rid, idx, lower(concat_ws(' ', sentence1, sentence2)) AS text FROM train_pairs
), rows_ AS (
  SELECT rid, idx, CASE WHEN regexp_replace(text, '[ \t\n\r\f\v]+$', '') = '' AND text <> '' THEN []::VARCHAR[]
                        ELSE regexp_split_to_array(regexp_replace(text, '[ \t\n\r\f\v]+$', ''), '[ \t\n\r\f\v]') END AS tokens
  FROM src
), occ AS (
  SELECT rid, idx, unnest(tokens) AS token FROM rows_
), toks AS (
  SELECT DISTINCT token FROM occ
), b AS (
  SELECT token, hex(encode(token)) AS hx, octet_length(encode(token)) AS n FROM toks
), k AS (
  SELECT token, n, hx,
    list_transform(range(n // 4), lambda j:
        CAST(('0x' || substr(hx, 8 * j + 1, 2)) AS UBIGINT)
      | (CAST(('0x' || substr(hx, 8 * j + 3, 2)) AS UBIGINT) << 8)
      | (CAST(('0x' || substr(hx, 8 * j + 5, 2)) AS UBIGINT) << 16)
      | (CAST(('0x' || substr(hx, 8 * j + 7, 2)) AS UBIGINT) << 24)) AS blocks,
    list_reduce(list_transform(range(4 * (n // 4), n), lambda i:
        CAST(('0x' || substr(hx, 2 * i + 1, 2)) AS UBIGINT) << (8 * (i % 4))),
      lambda a, x: a | x, CAST(0 AS UBIGINT)) AS tail
  FROM b
), mixed AS (
  SELECT token, n, tail,
    list_transform(blocks, lambda x: ((((((x * 3432918353) % 4294967296) << 15) | (((x * 3432918353) % 4294967296) >> 17)) & 4294967295) * 461845907) % 4294967296) AS ks
  FROM k
), body AS (
  SELECT token, n, tail,
    list_reduce(ks, lambda h, x: (((((xor(h, x) << 13) | (xor(h, x) >> 19)) & 4294967295) * 5 + 3864292196) % 4294967296),
                CAST(42 AS UBIGINT)) AS h
  FROM mixed
), tailed AS (
  SELECT token, xor(CASE WHEN n % 4 = 0 THEN h
               ELSE xor(h, ((((((tail * 3432918353) % 4294967296) << 15) | (((tail * 3432918353) % 4294967296) >> 17)) & 4294967295) * 461845907) % 4294967296) END,
              CAST(n AS UBIGINT)) AS h
  FROM body
), f1 AS (SELECT token, (xor(h, h >> 16) * 2246822507) % 4294967296 AS h FROM tailed
), f2 AS (SELECT token, (xor(h, h >> 13) * 3266489909) % 4294967296 AS h FROM f1
), f3 AS (SELECT token, xor(h, h >> 16) AS h FROM f2), buckets AS (
  SELECT token, CAST(((CAST(h AS BIGINT) - CASE WHEN h >= 2147483648 THEN 4294967296 ELSE 0 END) % 1000 + 1000) % 1000 AS INTEGER) AS bucket FROM f3
)
SELECT bucket, count(DISTINCT token) AS distinct_tokens, count(*) AS occurrences
FROM occ JOIN buckets USING (token) GROUP BY bucket
