-- TF-IDF of each distinct feed post with the training idf; unseen buckets take ln(m + 1).
-- Terms are the cleaned, stop-word-free tokens; a term's bucket is MurmurHash3 x86 32-bit (seed 42)
-- of its UTF-8 bytes modulo 2^18, computed below from the bytes with 32-bit arithmetic.
with train_rows as (select 'train' as kind, row_number() over () as rid, coalesce(content, '') as content, case when sentiment = 4 then 1.0 else -1.0 end as y from corpus_train where sentiment in (0, 4)),
src as (select kind, rid, content from train_rows union all select 'post' as kind, post_id as rid, arg_min_null(content, received_at) as content from feed_posts group by post_id),
tok_split as (
    select kind, rid,
           list_filter(string_split(regexp_replace(lower(coalesce(content, '')), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ' '),
                       lambda w: not starts_with(w, '@') and not starts_with(w, 'http')) as t
    from src),
tok_clean as (
    select kind, rid,
           list_transform(t, lambda w: replace(regexp_replace(w, '[\x{1F000}-\x{1FAFF}\x{2600}-\x{27BF}\x{2B00}-\x{2BFF}\x{FE0F}\x{200D}\x{20E3}]', '', 'g'), '#', '')) as t
    from tok_split),
tok_collapsed as (
    select kind, rid,
           list_transform(t, lambda w: array_to_string(
               list_filter(string_split(w, ''),
                           lambda c, i: i = 1 or c != string_split(w, '')[i - 1] or unicode(c) > 65535), '')) as t
    from tok_clean),
row_terms as (
    select kind, rid,
           list_filter(list_transform(t, lambda w: regexp_replace(w, '\pP([\t\n\x0B\f\r ]|$)', '\1', 'g')),
                       lambda w: w != '' and lower(w) not in (
        'i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your', 'yours', 'yourself',
        'yourselves', 'he', 'him', 'his', 'himself', 'she', 'her', 'hers', 'herself', 'it', 'its',
        'itself', 'they', 'them', 'their', 'theirs', 'themselves', 'what', 'which', 'who', 'whom', 'this',
        'that', 'these', 'those', 'am', 'is', 'are', 'was', 'were', 'be', 'been', 'being', 'have', 'has',
        'had', 'having', 'do', 'does', 'did', 'doing', 'a', 'an', 'the', 'and', 'but', 'if', 'or',
        'because', 'as', 'until', 'while', 'of', 'at', 'by', 'for', 'with', 'about', 'against', 'between',
        'into', 'through', 'during', 'before', 'after', 'above', 'below', 'to', 'from', 'up', 'down', 'in',
        'out', 'on', 'off', 'over', 'under', 'again', 'further', 'then', 'once', 'here', 'there', 'when',
        'where', 'why', 'how', 'all', 'any', 'both', 'each', 'few', 'more', 'most', 'other', 'some',
        'such', 'no', 'nor', 'not', 'only', 'own', 'same', 'so', 'than', 'too', 'very', 's', 't', 'can',
        'will', 'just', 'don', 'should', 'now', 'i''ll', 'you''ll', 'he''ll', 'she''ll', 'we''ll',
        'they''ll', 'i''d', 'you''d', 'he''d', 'she''d', 'we''d', 'they''d', 'i''m', 'you''re', 'he''s',
        'she''s', 'it''s', 'we''re', 'they''re', 'i''ve', 'we''ve', 'you''ve', 'they''ve', 'isn''t',
        'aren''t', 'wasn''t', 'weren''t', 'haven''t', 'hasn''t', 'hadn''t', 'don''t', 'doesn''t',
        'didn''t', 'won''t', 'wouldn''t', 'shan''t', 'shouldn''t', 'mustn''t', 'can''t', 'couldn''t',
        'cannot', 'could', 'here''s', 'how''s', 'let''s', 'ought', 'that''s', 'there''s', 'what''s',
        'when''s', 'where''s', 'who''s', 'why''s', 'would'
                       )) as terms
    from tok_collapsed),
row_term_list as (select kind, rid, unnest(terms) as term from row_terms),
distinct_terms as (select distinct term from row_term_list),
term_bytes as (
    select term, octet_length(encode(term)) as n,
           list_transform(range(octet_length(encode(term))),
                          lambda i: ('0x' || substr(hex(encode(term)), 2 * i + 1, 2))::BIGINT) as b
    from distinct_terms),
block_words as (
    select term, n, b,
           list_transform(range(n // 4), lambda j:
               ((b[4 * j + 1] + b[4 * j + 2] * 256 + b[4 * j + 3] * 65536 + b[4 * j + 4] * 16777216)::HUGEINT
                * 3432918353) % 4294967296) as k1
    from term_bytes),
mixed_blocks as (
    select term, n, b,
           list_transform(k1, lambda x: (((((x::BIGINT) << 15) | ((x::BIGINT) >> 17)) & 4294967295)
                                         * 461845907) % 4294967296) as k
    from block_words),
body as (
    select term, n,
           list_reduce(k, lambda h, x: ((((xor(h, x) << 13) | (xor(h, x) >> 19)) & 4294967295) * 5 + 3864292196)
                                       % 4294967296, 42::BIGINT) as h,
           case n % 4
               when 0 then null
               when 1 then b[n]
               when 2 then b[n - 1] + b[n] * 256
               else b[n - 2] + b[n - 1] * 256 + b[n] * 65536 end as tail
    from mixed_blocks),
tail_mixed as (
    select term, n, h, ((tail::HUGEINT * 3432918353) % 4294967296)::BIGINT as t1 from body),
with_tail as (
    select term, n,
           xor(h, coalesce(((((t1 << 15) | (t1 >> 17)) & 4294967295) * 461845907) % 4294967296, 0)) as h
    from tail_mixed),
fmix1 as (select term, xor(xor(h, n), (xor(h, n) >> 16)) as h from with_tail),
fmix2 as (select term, ((h::HUGEINT * 2246822507) % 4294967296)::BIGINT as h from fmix1),
fmix3 as (select term, xor(h, (h >> 13)) as h from fmix2),
fmix4 as (select term, ((h::HUGEINT * 3266489909) % 4294967296)::BIGINT as h from fmix3),
term_buckets as (select term, (xor(h, (h >> 16)) % 262144)::INTEGER as bucket from fmix4),
row_bucket_tf as (
    select kind, rid, bucket, count(*)::double as tf
    from row_term_list join term_buckets using (term)
    group by kind, rid, bucket),
training_m as (select count(*) as m from train_rows),
training_df as (
    select bucket, count(*)::bigint as df from row_bucket_tf where kind = 'train' group by bucket),
training_idf as (
    select bucket, df, ln(((select m from training_m) + 1.0) / (df + 1.0)) as idf from training_df)
select p.rid as post_id, p.bucket,
       p.tf * coalesce(i.idf, ln((select m from training_m) + 1.0)) as value
from row_bucket_tf p left join training_idf i using (bucket)
where p.kind = 'post'
