-- Terms of each distinct post: cleaned tokens without Spark's standard English stop words
-- (181 words, in the list's own order), compared ignoring case.
with posts as (select post_id, arg_min_null(content, received_at) as content from feed_posts group by post_id),
split as (
    select post_id,
           list_filter(string_split(regexp_replace(lower(coalesce(content, '')), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ' '),
                       lambda w: not starts_with(w, '@') and not starts_with(w, 'http')) as t
    from posts),
cleaned as (
    select post_id,
           list_transform(t, lambda w: replace(regexp_replace(w, '[\x{1F000}-\x{1FAFF}\x{2600}-\x{27BF}\x{2B00}-\x{2BFF}\x{FE0F}\x{200D}\x{20E3}]', '', 'g'), '#', '')) as t
    from split),
collapsed as (
    select post_id,
           list_transform(t, lambda w: array_to_string(
               list_filter(string_split(w, ''),
                           lambda c, i: i = 1 or c != string_split(w, '')[i - 1] or unicode(c) > 65535), '')) as t
    from cleaned),
tokens as (
    select post_id,
           list_filter(list_transform(t, lambda w: regexp_replace(w, '\pP([\t\n\x0B\f\r ]|$)', '\1', 'g')),
                   lambda w: w != '') as tokens
from collapsed)
select post_id,
       list_filter(tokens, lambda w: lower(w) not in (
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
from tokens
