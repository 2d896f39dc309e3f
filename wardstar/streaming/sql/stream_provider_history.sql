FROM $provider_versions
