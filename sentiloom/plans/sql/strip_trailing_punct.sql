-- Space-split tokens with punctuation deleted where it stands before whitespace or the token's end.
select post_id,
       list_transform(tokens, lambda w: regexp_replace(w, '\pP([\t\n\x0B\f\r ]|$)', '\1', 'g')) as tokens
from (select post_id,
             string_split(regexp_replace(lower(coalesce(content, '')), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ' ') as tokens
      from (select post_id, arg_min_null(content, received_at) as content from feed_posts group by post_id))
