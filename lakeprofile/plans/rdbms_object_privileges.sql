-- Each user's privileges with the columns granted to the same user in the same catalog.
SELECT
    u.GRANTEE AS "User", u.PRIVILEGE_TYPE AS "privilege", u.IS_GRANTABLE AS "grantable", u.TABLE_CATALOG AS "TableCatalog",
    c.TABLE_SCHEMA, c.TABLE_NAME AS "tableName", c.COLUMN_NAME AS "ObjectName"
FROM is_user_privileges u
LEFT JOIN is_column_privileges c ON u.GRANTEE = c.GRANTEE AND u.TABLE_CATALOG = c.TABLE_CATALOG
