-- Which of its three files each delivery of repair orders lacks.
WITH files AS (
    SELECT
        regexp_extract(path, '^(.*)/', 1) AS folder,
        TRY_CAST(array_to_string(string_split(path, '/')[4:6], '-') AS DATE) AS folder_date,
        [kind FOR kind IN ['CONS', 'RO', 'VEH'] IF contains(string_split(path, '/')[-1], kind)] AS kinds,
        body
    FROM landed_files
    WHERE feed = 'ro_set'
), folders AS (
    SELECT
        folder,
        min(folder_date) AS folder_date,
        count(*) AS files,
        count(*) FILTER (kinds = []) AS stray_files,
        flatten(list(if(body <> '', kinds, []))) AS delivered
    FROM files
    GROUP BY folder
)
SELECT
    * EXCLUDE (delivered),
    [kind FOR kind IN ['CONS', 'RO', 'VEH'] IF NOT list_contains(delivered, kind)] AS missing_types,
    missing_types = [] AS complete
FROM folders
