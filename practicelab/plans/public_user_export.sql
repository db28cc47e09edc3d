-- Live users with their public profile fields only.
-- Written for DuckDB over the raw tables.
SELECT id, userName, userAvatar, userProfile, userRole, createTime FROM oj_user WHERE isDelete = 0
