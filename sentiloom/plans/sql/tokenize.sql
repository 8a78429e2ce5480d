-- Cleaned word list of each distinct post: all cleaning steps in their fixed order.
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
    from cleaned)
select post_id,
       list_filter(list_transform(t, lambda w: regexp_replace(w, '\pP([\t\n\x0B\f\r ]|$)', '\1', 'g')),
                   lambda w: w != '') as tokens
from collapsed
