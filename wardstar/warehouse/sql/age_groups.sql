-- Each age group with its youngest and oldest age.
FROM (VALUES ('0-17', -9999, 17), ('18-34', 18, 34), ('35-49', 35, 49), ('50-64', 50, 64), ('65+', 65, 9999))
    AS age_groups (label, youngest, oldest)
