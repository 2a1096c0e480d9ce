"""``DataFrame -> DataFrame`` transforms; every one works on batch input and,
where the semantics allow, on a streaming DataFrame as well."""
