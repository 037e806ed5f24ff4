SELECT objectid, CAST(EditDate AS VARCHAR) AS text, EditDate AS parsed FROM mooring
