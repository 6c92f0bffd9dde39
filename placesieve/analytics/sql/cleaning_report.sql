WITH stages AS (
    SELECT
        file_name, full_text,
        regexp_replace(full_text, {{url_pattern}}, ' ', 'g') AS after_urls,
        regexp_replace(after_urls, {{mention_pattern}}, ' ', 'g') AS after_mentions,
        regexp_replace(after_mentions, {{hashtag_pattern}}, ' ', 'g') AS after_hashtags,
        regexp_replace(after_hashtags, {{emoji_pattern}}, ' ', 'g') AS after_emojis,
        regexp_replace(after_emojis, {{smiley_pattern}}, ' ', 'g') AS after_smileys,
        {{cleaned_text}} AS cleaned
    FROM payloads
)
SELECT
    file_name,
    count(full_text) AS texts,
    coalesce(sum(len(regexp_extract_all(full_text, {{url_pattern}}))), 0)::BIGINT AS urls,
    coalesce(sum(len(regexp_extract_all(after_urls, {{mention_pattern}}))), 0)::BIGINT AS mentions,
    coalesce(sum(len(regexp_extract_all(after_mentions, {{hashtag_pattern}}))), 0)::BIGINT AS hashtags,
    coalesce(sum(len(regexp_extract_all(after_hashtags, {{emoji_pattern}}))), 0)::BIGINT AS emojis,
    coalesce(sum(len(regexp_extract_all(after_emojis, {{smiley_pattern}}))), 0)::BIGINT AS smileys,
    coalesce(sum(len(regexp_extract_all(after_smileys, {{reserved_pattern}}))), 0)::BIGINT AS reserved_words,
    coalesce(sum(length(full_text)), 0)::BIGINT AS chars_before,
    coalesce(sum(length(cleaned)), 0)::BIGINT AS chars_after,
    count(*) FILTER (full_text <> '' AND cleaned = '') AS emptied
FROM stages
GROUP BY file_name
