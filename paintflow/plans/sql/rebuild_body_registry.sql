-- uses: registry_by_scope
SELECT * EXCLUDE (scope) FROM registry_by_scope WHERE scope = 'all'
