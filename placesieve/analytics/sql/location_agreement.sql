SELECT
    tag.country_code,
    count(*) AS tagged_posts,
    count(user_location.country_code) AS with_profile,
    count(*) FILTER (user_location.country_code = tag.country_code) AS same_country,
    count(*) FILTER (user_location.country_code = tag.country_code AND user_location.state = tag.state) AS same_state,
    count(*) FILTER (list_contains(codes, tag.country_code)) AS mentions_country,
    same_country / nullif(with_profile, 0) AS agreement
FROM (SELECT *, if(geo.country_code IS NOT NULL, geo, place) AS tag FROM {{distinct_posts}})
WHERE tag.country_code IS NOT NULL
GROUP BY tag.country_code
