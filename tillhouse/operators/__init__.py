"""Business rules as DataFrame transformations. They do not depend on storage paths or publish output."""
