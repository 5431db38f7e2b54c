-- Each user's privileges and whether they can grant them.
SELECT GRANTEE AS "user", TABLE_CATALOG AS "tableCatalog", PRIVILEGE_TYPE AS "previlegeType", IS_GRANTABLE AS "grantable"
FROM is_user_privileges
